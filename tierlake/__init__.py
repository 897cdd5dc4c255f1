"""Spark jobs that load paginated JSON feeds into a three-layer data lake (raw, curated, summary)."""

"""Data sources and sinks: paginated feeds, the raw JSON folder and Parquet tables."""

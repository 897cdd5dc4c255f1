"""Data quality checks, profiling and monitoring for the lake."""

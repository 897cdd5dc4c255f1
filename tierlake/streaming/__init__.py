"""Structured Streaming jobs that update the data lake as pages and records arrive."""

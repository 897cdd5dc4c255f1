"""Batch jobs that load and maintain the three layers of the data lake."""

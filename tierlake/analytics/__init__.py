"""Analytical queries over the lake: summaries, history, locations, duplicates and estimates."""

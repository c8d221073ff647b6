"""Structured Streaming jobs that keep the history and the latest quotes current."""

"""Structured Streaming jobs over the file feed and the query log."""

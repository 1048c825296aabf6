"""Structured Streaming jobs over the feed message log."""

"""Structured Streaming versions of the roster load and the feed counts."""

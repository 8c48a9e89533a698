"""Structured Streaming jobs over the posting change feed."""

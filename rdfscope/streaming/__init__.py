"""Structured Streaming versions of the load, filter and statistics jobs."""

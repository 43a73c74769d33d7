"""Incremental preprocessing with Structured Streaming."""

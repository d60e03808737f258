"""Incremental jobs over Structured Streaming sources."""

"""Structured Streaming versions of the load: the source read as an append-only stream."""

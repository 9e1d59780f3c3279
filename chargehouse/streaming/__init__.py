"""Structured Streaming jobs that update tables incrementally as status polls arrive."""

"""Structured Streaming jobs. Their results don't depend on batching, arrival order or restarts."""

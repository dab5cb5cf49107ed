"""Structured Streaming jobs that incrementally update tables as releases and response pages arrive."""

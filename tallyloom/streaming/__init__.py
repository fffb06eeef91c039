"""Structured Streaming jobs that incrementally update tables as reports arrive."""

"""Structured Streaming jobs that incrementally update tables as ratings and movie catalog updates arrive."""

"""Structured Streaming jobs that incrementally update stored tables as new mart rows arrive."""

"""Structured Streaming jobs that incrementally update stored graph metrics."""

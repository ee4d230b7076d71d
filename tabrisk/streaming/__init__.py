"""Structured Streaming jobs that incrementally update the survey and score tables."""

"""Structured Streaming jobs that incrementally update tables as reports and requests arrive."""

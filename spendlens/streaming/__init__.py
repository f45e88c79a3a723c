"""Structured Streaming jobs that incrementally update tables as expenses and budget revisions arrive."""

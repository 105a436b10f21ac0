"""Structured Streaming jobs that incrementally update tables as new rows and files arrive."""

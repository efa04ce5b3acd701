"""Structured Streaming jobs that incrementally update tables as text files or feed messages arrive."""

"""Structured Streaming jobs that incrementally update aggregate tables as files arrive."""

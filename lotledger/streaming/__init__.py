"""Structured Streaming jobs that incrementally update billing tables as files arrive."""

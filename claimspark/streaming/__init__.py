"""Structured Streaming jobs that keep results current as claim files arrive."""

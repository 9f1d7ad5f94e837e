"""Readers and loaders: declared schemas, cleaned table scans, code lists, ingest."""

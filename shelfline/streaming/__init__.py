"""Structured Streaming versions of the ingest jobs, reading export files as they land."""

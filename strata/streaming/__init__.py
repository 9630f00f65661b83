"""Incremental versions of ingest and the monthly measures (Structured Streaming)."""

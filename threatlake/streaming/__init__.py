"""Structured Streaming forms of the weekly jobs (incremental runs over landed files)."""

"""Structured Streaming jobs that ingest incoming files and can be stopped and resumed."""

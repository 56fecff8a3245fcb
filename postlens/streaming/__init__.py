"""Structured Streaming ingest of dump lines."""

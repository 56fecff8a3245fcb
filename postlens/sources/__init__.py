"""Readers and writers of the zstd-compressed NDJSON dump files."""

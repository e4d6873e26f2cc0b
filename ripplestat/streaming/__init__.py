"""Structured Streaming jobs: file-by-file ingest and live location activity."""

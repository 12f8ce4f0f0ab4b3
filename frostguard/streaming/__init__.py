"""Structured Streaming jobs: scoring, file ingest, de-duplication and upserts."""

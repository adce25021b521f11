"""Structured Streaming jobs: ingest, de-duplicate, sum and store readings."""

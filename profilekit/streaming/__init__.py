"""Structured Streaming jobs: the ingest fan-out and the stored stream reports."""

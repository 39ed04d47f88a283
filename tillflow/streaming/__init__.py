"""Structured Streaming ingest of landed batches."""

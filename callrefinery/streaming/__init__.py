"""Structured Streaming versions of ingest, silver upsert and running totals."""

"""Readers: parquet tables, CSV batch folders and landed line tables."""

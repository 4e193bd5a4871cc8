"""Readers and writers: stored tables, API responses, raw JSON lines, Parquet layers, CSV previews."""

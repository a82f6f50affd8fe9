"""Readers and writers: parquet tables, log files, raw-table ingest."""

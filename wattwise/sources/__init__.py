"""Readers and writers: parquet tables, CSV files, external tables and file listings."""

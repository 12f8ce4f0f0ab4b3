"""Readers and writers: table scans with explicit schemas, CSV, Parquet and landing files."""

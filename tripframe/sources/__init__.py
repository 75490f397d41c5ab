"""Readers and writers: Parquet tables, raw feed lines and CSV files."""

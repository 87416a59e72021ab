"""Readers and writers: Parquet tables, delimited text lines and delimited files."""

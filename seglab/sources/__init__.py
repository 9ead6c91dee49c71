"""Readers and writers: Parquet tables, delimited text, JDBC and saved extracts."""

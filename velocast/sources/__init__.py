"""Readers and writers: Parquet tables, semicolon CSV, JSON lines, observation files."""

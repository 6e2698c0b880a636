"""Readers and writers: text files, Parquet tables, CSV reports and stored tables."""

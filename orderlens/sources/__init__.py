"""Readers and writers: feed files, Parquet tables and the shared scratch folder."""

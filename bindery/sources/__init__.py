"""Readers and writers for text files, Parquet tables and shared scratch storage."""

"""Readers and writers for Parquet, CSV, feed files and stored tables."""

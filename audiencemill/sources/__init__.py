"""Readers and writers for CSV files, Parquet tables and the shared working directory."""

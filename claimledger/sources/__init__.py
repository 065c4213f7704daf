"""Readers and writers for Parquet tables, document folders, policy CSV files and JSON records."""

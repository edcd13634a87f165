"""Readers and writers for Parquet, text, CSV, JSON and JDBC data sources."""

"""Readers and writers for pipeline inputs and outputs: Parquet tables, CSV exports and site files."""

"""Readers and writers for the layer tables (CSV and Parquet)."""

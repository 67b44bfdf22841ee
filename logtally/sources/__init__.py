"""Readers for request data: hourly CSV files and the Parquet tables in a data directory."""

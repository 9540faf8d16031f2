"""Readers for landed data: Parquet tables, API responses as JSON Lines, text files."""

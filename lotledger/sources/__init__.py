"""Readers for Parquet tables, text reports, workbooks and SQL databases."""

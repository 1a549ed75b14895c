"""Readers and writers for JSON, CSV, Parquet and relational databases."""

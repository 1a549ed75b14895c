"""Typed Parquet tables with atomic writes."""

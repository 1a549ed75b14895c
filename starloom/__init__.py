"""Dimensional ETL on Spark: build star schemas, lookup tables and reports from raw files."""

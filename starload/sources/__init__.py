"""Data sources and load targets: Parquet folders, catalog tables and relational databases."""

"""Parquet tables, CSV exports and scratch space on any file system that Spark supports."""

"""Data quality checks that run before and after a load."""

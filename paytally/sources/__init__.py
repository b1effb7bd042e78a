"""Readers for input tables and folders of workbooks and CSV feeds."""

"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Operators that analyse documents read only
the specified columns and return the document ID with their results, which avoids column name
collisions. Operators that filter or rewrite documents preserve all input columns.
"""

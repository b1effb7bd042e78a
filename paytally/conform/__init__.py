"""Conform every source format to typed rows with a common schema."""

"""General-purpose DataFrame operators that handle key skew and return exact results."""

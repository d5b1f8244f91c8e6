"""Column expressions and other scalar helpers."""

"""Column expressions: missing tokens and numbers, ids from names, rounding."""

"""Column expressions for numbers, timestamps, identifiers and CSV fields."""

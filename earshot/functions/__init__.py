"""Column expressions, and conversions between Arrow columns and matrices."""

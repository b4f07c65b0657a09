"""Column-level helpers: exact rounding, text patterns and masks."""

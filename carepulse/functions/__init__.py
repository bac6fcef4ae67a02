"""Column helpers: plain functions returning ``Column`` built from Spark's
built-in expressions (defaults for blanks, range clamps, title case,
frequency codes, national-ID rules, half-up rounding)."""

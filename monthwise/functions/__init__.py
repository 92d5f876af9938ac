"""Scalar functions. Each takes columns or column names and returns a built-in Spark expression."""

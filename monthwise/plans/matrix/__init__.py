"""Wide-format sheets with one row per series and one column per period."""

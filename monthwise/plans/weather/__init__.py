"""Monthly weather station readings."""

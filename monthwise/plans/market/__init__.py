"""Daily opening and closing prices, delivered in multi-ticker files."""

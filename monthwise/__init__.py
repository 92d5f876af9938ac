"""Turn external indicator feeds into clean, date-aligned monthly feature tables on Spark."""

__version__ = "0.1.0"

"""Feature tables for modelling, built from multiple feeds."""

"""Queries on delivery metadata: file arrivals and load status."""

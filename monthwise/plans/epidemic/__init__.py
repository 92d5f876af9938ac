"""Daily running totals of cases and vaccinations per state."""

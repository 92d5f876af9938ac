"""Weekly search interest per category, delivered in overlapping extracts."""

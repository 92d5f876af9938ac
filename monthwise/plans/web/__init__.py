"""Monthly exports of website conversions and traffic."""

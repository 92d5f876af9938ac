"""Economic series, delivered as folders of CSV files with a date column and a column per series."""

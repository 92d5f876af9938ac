-- The cleaned cells without each sheet's latest date.
SELECT * FROM {{matrix_cleaned}} QUALIFY period_date < max(period_date) OVER (PARTITION BY batch, file_name)

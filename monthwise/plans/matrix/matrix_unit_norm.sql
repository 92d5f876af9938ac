SELECT batch, file_name, series_code, period_date,
    sqrt(sum(amount * amount) OVER (PARTITION BY batch, file_name, period_date)) AS date_norm,
    CASE WHEN date_norm = 0 THEN 0 ELSE amount / date_norm END AS scaled_amount
FROM {{finite_cells}}

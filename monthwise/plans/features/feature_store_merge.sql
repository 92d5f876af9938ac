WITH offers AS (
    SELECT 'price' AS feed, ticker AS series_code, month_start AS day, midpoint AS amount,
        batch || '/' || file_name AS source_name, 0 AS row_no
    FROM {{market_monthly}}
    UNION ALL SELECT 'matrix', series_code, period_date, amount, batch || '/' || file_name, 0 FROM {{matrix_features}}
    UNION ALL SELECT 'macro', series_code, obs_date, amount, folder, 0 FROM {{macro_aligned}}
    UNION ALL SELECT feed, series_code, month_start, amount, file_path, row_no FROM {{periodic_cells}}
)
SELECT feed, series_code, date_trunc('month', day)::DATE AS month_start, amount, source_name
FROM offers
WHERE amount IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, series_code, month_start ORDER BY source_name DESC, day, row_no) = 1

WITH cells AS (
    SELECT *, amount IS NULL AND period_date < max(period_date) OVER (PARTITION BY batch, file_name) AS is_gap
    FROM {{matrix_cleaned}}
)
SELECT batch, file_name, series_code, count(*) FILTER (is_gap) AS n_missing,
    count(*) FILTER (isinf(amount)) AS n_infinite, min(period_date) FILTER (is_gap) AS first_missing
FROM cells
GROUP BY ALL
HAVING n_missing > 0 OR n_infinite > 0

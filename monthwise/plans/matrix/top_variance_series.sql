WITH chosen AS (
    SELECT batch, file_name, series_code
    FROM {{series_variance_buckets}}
    QUALIFY 100 * (rank_no - 1) <= 15 * (count(*) OVER (PARTITION BY batch, file_name) - 1)
)
SELECT batch, file_name, series_code, period_date, amount
FROM {{finite_cells}} JOIN chosen USING (batch, file_name, series_code)

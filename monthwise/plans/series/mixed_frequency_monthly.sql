WITH chosen AS (
    SELECT feed, series_code, date_trunc('month', obs_date)::DATE AS month_start, amount, obs_date
    FROM {{series_file_cells}}
    WHERE amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, series_code, month_start ORDER BY obs_date, file_path DESC, row_no DESC, column_no DESC
    ) = 1
), months AS (
    SELECT feed, series_code,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM chosen
    GROUP BY feed, series_code
)
SELECT feed, series_code, month_start, last_value(amount IGNORE NULLS) OVER history AS amount,
    max(obs_date) OVER history AS source_date, obs_date IS NULL AS is_filled
FROM months LEFT JOIN chosen USING (feed, series_code, month_start)
WINDOW history AS (PARTITION BY feed, series_code ORDER BY month_start)

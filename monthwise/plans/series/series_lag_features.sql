SELECT feed, series_code, month_start, amount,
    lag(amount, 1) OVER history AS lag_1, lag(amount, 3) OVER history AS lag_3, lag(amount, 12) OVER history AS lag_12,
    (amount - lag_12) / nullif(abs(lag_12), 0) AS yearly_growth,
    CASE WHEN count(*) OVER past_year = 12 AND min(amount) OVER past_year < max(amount) OVER past_year
        THEN (amount - avg(amount) OVER past_year) / stddev_samp(amount) OVER past_year END AS trailing_z
FROM {{mixed_frequency_monthly}}
WINDOW history AS (PARTITION BY feed, series_code ORDER BY month_start),
    past_year AS (PARTITION BY feed, series_code ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)

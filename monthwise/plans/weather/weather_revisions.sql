WITH versions AS (
    SELECT station_id, obs_month, indicator, batch, avg(amount) FILTER (isfinite(amount)) AS amount
    FROM {{indicator_readings}}
    GROUP BY ALL
), compared AS (
    SELECT station_id, obs_month, indicator, batch,
        lag(batch) OVER history AS previous_batch, lag(amount) OVER history AS old_amount, amount AS new_amount
    FROM versions
    WINDOW history AS (PARTITION BY station_id, obs_month, indicator ORDER BY batch)
)
SELECT *,
    CASE WHEN old_amount IS NULL THEN 'supplied' WHEN new_amount IS NULL
        THEN 'withdrawn' ELSE 'changed' END AS change_kind
FROM compared
WHERE previous_batch IS NOT NULL
    AND ((old_amount IS NULL) != (new_amount IS NULL) OR abs(new_amount - old_amount) > 1e-6)

WITH reported AS (
    SELECT DISTINCT station_id, date_trunc('month', obs_month)::DATE AS stopped
    FROM {{indicator_readings}}
    WHERE amount IS NOT NULL
), gaps AS (
    SELECT *, lead(stopped) OVER (PARTITION BY station_id ORDER BY stopped) AS resumed FROM reported
)
SELECT station_id, (stopped + INTERVAL 1 MONTH)::DATE AS first_month, (resumed - INTERVAL 1 MONTH)::DATE AS last_month,
    (datediff('month', stopped, resumed) - 1)::INTEGER AS n_months
FROM gaps
WHERE n_months > 0

WITH latest AS (
    SELECT station_id, max(obs_month) AS last_month FROM {{indicator_readings}} WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT station_id, last_month,
    datediff('month', last_month, (SELECT max(last_month) FROM latest))::INTEGER AS months_silent
FROM weather_stations LEFT JOIN latest USING (station_id)
WHERE station_id IS NOT NULL
    AND coalesce(datediff('month', last_month, (SELECT max(last_month) FROM latest)) > 3, true)

SELECT batch, station_id, obs_month, indicator, count(amount) AS n_readings, avg(amount) AS amount
FROM {{indicator_readings}}
WHERE amount IS NOT NULL
GROUP BY ALL

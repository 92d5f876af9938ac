WITH newest AS (
    SELECT station_id, obs_month, avg(tavg) AS tavg
    FROM weather_readings
    WHERE station_id IS NOT NULL AND obs_month IS NOT NULL AND isfinite(tavg)
    GROUP BY station_id, obs_month, batch
    QUALIFY batch = max(batch) OVER (PARTITION BY station_id, obs_month)
)
SELECT *, count(*) OVER season AS n_normal, avg(tavg) OVER season AS normal_tavg, tavg - normal_tavg AS anomaly
FROM newest
WINDOW season AS (PARTITION BY station_id, month(obs_month))

WITH versions AS (
    SELECT station_id, obs_month, batch, avg(COLUMNS(* EXCLUDE (batch, obs_month, station_id)))
    FROM {{measured_readings}}
    WHERE station_id IS NOT NULL AND obs_month IS NOT NULL
    GROUP BY station_id, obs_month, batch
)
SELECT station_id, obs_month, batch, min(batch) OVER same_key AS first_batch, tavg, tmin, tmax, prcp, wspd, pres, tsun
FROM versions
WINDOW same_key AS (PARTITION BY station_id, obs_month)
QUALIFY batch = max(batch) OVER same_key

WITH stations AS (
    SELECT as_of, obs_month, avg(COLUMNS(* EXCLUDE (as_of, obs_month, station_id)))
    FROM {{weather_extract}}
    GROUP BY as_of, obs_month, station_id
)
SELECT as_of, obs_month,
    avg(COLUMNS('tavg|tmin|tmax|prcp|wspd|pres|tsun')) AS 'avg_\0',
    min(COLUMNS('tavg|tmin|tmax|prcp|wspd|pres|tsun')) AS 'min_\0',
    max(COLUMNS('tavg|tmin|tmax|prcp|wspd|pres|tsun')) AS 'max_\0'
FROM stations
WHERE coalesce(tavg, tmin, tmax, prcp, wspd, pres, tsun) IS NOT NULL
GROUP BY as_of, obs_month

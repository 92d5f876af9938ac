SELECT obs_month, indicator, count(*) AS n_stations, avg(amount) AS avg_amount,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM {{weather_latest_merge}} UNPIVOT (amount FOR indicator IN (tavg, tmin, tmax, prcp, wspd, pres, tsun))
GROUP BY ALL

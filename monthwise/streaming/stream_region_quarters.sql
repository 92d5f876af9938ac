SELECT batch, region_name, date_trunc('quarter', obs_month)::DATE AS quarter_start, count(*) AS n_readings,
    avg(tavg) AS avg_tavg, min(tmin) AS min_tmin, max(tmax) AS max_tmax, avg(prcp) AS avg_prcp
FROM {{measured_readings}}
JOIN (SELECT DISTINCT station_id, region_name FROM weather_stations JOIN state_regions USING (state_code))
    USING (station_id)
WHERE obs_month IS NOT NULL AND region_name IS NOT NULL
GROUP BY ALL

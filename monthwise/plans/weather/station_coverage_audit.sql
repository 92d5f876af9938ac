SELECT station_id,
    count(batch) AS n_readings, count(DISTINCT obs_month) AS n_months,
    count(line_id) AS n_listings, count(DISTINCT state_code) AS n_states,
    CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_readings = 0 THEN 'silent' ELSE 'covered' END AS coverage
FROM (FROM weather_readings UNION ALL BY NAME FROM weather_stations)
WHERE station_id IS NOT NULL
GROUP BY station_id

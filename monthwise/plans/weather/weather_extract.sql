SELECT as_of, readings.* EXCLUDE (batch)
FROM {{measured_readings}} readings
JOIN (VALUES (DATE '2023-03-01', DATE '2018-03-01'), (DATE '2023-05-31', DATE '2023-02-28')) runs (as_of, since)
    ON obs_month BETWEEN since AND as_of
WHERE station_id IN (SELECT station_id FROM weather_stations)

SELECT DISTINCT s.station_id, r.region_name, r.state_name
FROM weather_stations s
LEFT JOIN state_regions r ON s.state_code IS NOT DISTINCT FROM r.state_code
WHERE s.station_id IS NOT NULL

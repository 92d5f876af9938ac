-- One row per keyed reading and indicator, missing values included.
SELECT *
FROM {{measured_readings}} UNPIVOT INCLUDE NULLS (amount FOR indicator IN (tavg, tmin, tmax, prcp, wspd, pres, tsun))
WHERE station_id IS NOT NULL AND obs_month IS NOT NULL

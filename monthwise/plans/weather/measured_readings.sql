-- The weather readings with NaN as null.
SELECT batch, station_id, obs_month,
    CASE WHEN NOT isnan(tavg) THEN tavg END AS tavg,
    CASE WHEN NOT isnan(tmin) THEN tmin END AS tmin,
    CASE WHEN NOT isnan(tmax) THEN tmax END AS tmax,
    CASE WHEN NOT isnan(prcp) THEN prcp END AS prcp,
    CASE WHEN NOT isnan(wspd) THEN wspd END AS wspd,
    CASE WHEN NOT isnan(pres) THEN pres END AS pres,
    CASE WHEN NOT isnan(tsun) THEN tsun END AS tsun
FROM weather_readings

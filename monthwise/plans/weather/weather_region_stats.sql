SELECT batch, region_name, obs_month,
    avg(COLUMNS('tavg|tmin|tmax|prcp|wspd|pres|tsun')) AS 'avg_\0',
    min(COLUMNS('tavg|tmin|tmax|prcp|wspd|pres|tsun')) AS 'min_\0',
    max(COLUMNS('tavg|tmin|tmax|prcp|wspd|pres|tsun')) AS 'max_\0'
FROM {{weather_cleaned}}
WHERE region_name IS NOT NULL AND obs_month IS NOT NULL
GROUP BY batch, region_name, obs_month

SELECT batch, station_id, obs_month,
    list_count([tavg, tmin, tmax])::INTEGER AS n_values,
    list_avg([tavg, tmin, tmax]) AS row_mean,
    list_min([tavg, tmin, tmax]) AS row_min,
    list_max([tavg, tmin, tmax]) AS row_max
FROM {{measured_readings}}

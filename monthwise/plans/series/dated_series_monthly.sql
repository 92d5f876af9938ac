SELECT * EXCLUDE (feed, obs_date) FROM {{periodic_cells}} WHERE feed = 'dated'

SELECT * EXCLUDE (feed, month_start) FROM {{periodic_cells}}

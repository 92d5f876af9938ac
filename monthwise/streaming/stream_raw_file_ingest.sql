SELECT feed, series_code, count(DISTINCT file_path) AS n_files, count(*) AS n_cells, count(amount) AS n_amounts,
    min(obs_date) AS first_date, max(obs_date) AS last_date
FROM {{series_file_cells}}
GROUP BY ALL

WITH files AS {{raw_file_headers}}, shapes AS (
    SELECT file_path, count(*) AS n_rows, count(*) FILTER (len(fields) != n_columns) AS n_ragged
    FROM {{raw_records}} JOIN files USING (file_path)
    WHERE row_no > 0
    GROUP BY ALL
), contents AS (
    SELECT file_path,
        count(*) FILTER (column_no = date_no AND period_end IS NULL) AS n_bad_dates,
        count(period_end) FILTER (column_no = date_no)
            - count(DISTINCT period_end) FILTER (column_no = date_no) AS n_repeated_dates,
        count(*) FILTER (column_no IS DISTINCT FROM date_no AND amount IS NULL) AS n_missing
    FROM {{raw_cells}} JOIN files USING (file_path)
    GROUP BY file_path
)
SELECT file_path, date_no IS NOT NULL AS has_date, coalesce(COLUMNS('^n_.*'), 0) AS '\0'
FROM files LEFT JOIN shapes USING (file_path) LEFT JOIN contents USING (file_path)

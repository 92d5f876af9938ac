WITH files AS {{raw_file_headers}}
SELECT file_path, NULL::BIGINT AS row_no, CASE WHEN n_columns = 0 THEN 'empty file' ELSE 'no date column' END AS reason
FROM files
WHERE date_no IS NULL
UNION ALL
SELECT file_path, row_no, CASE WHEN text != '' THEN 'unreadable date: ' || text ELSE 'empty date' END
FROM {{raw_cells}} JOIN files USING (file_path)
WHERE column_no = date_no AND period_end IS NULL

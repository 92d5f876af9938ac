-- Every macro file with its series codes and its number of date columns.
SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder,
    [name FOR name IN fields IF name != 'DATE'] AS codes,
    coalesce(len(fields) - len(codes), 0) AS n_date_columns
FROM lake_files LEFT JOIN (SELECT file_path, fields FROM {{raw_records}} WHERE row_no = 0) USING (file_path)
WHERE starts_with(file_path, 'raw-data/macro/') AND ends_with(file_path, '.csv')

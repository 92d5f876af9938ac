-- Every raw CSV file with its number of columns and the place of its date column, if it has one.
SELECT file_path, coalesce(len(fields), 0)::INTEGER AS n_columns,
    list_position([lower(name) FOR name IN fields], 'date') AS date_no
FROM lake_files LEFT JOIN (FROM {{raw_records}} WHERE row_no = 0) USING (file_path)
WHERE starts_with(file_path, 'raw-data/') AND ends_with(file_path, '.csv')

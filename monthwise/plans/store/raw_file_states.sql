-- Every raw CSV file with the time of its folder's last output, which is null if there is none.
WITH files AS (
    SELECT file_path, modified_at, split_part(file_path, '/', 2) AS feed,
        regexp_replace(file_path, '/[^/]*$', '') AS folder
    FROM lake_files
)
SELECT raw.*, (
    SELECT max(output.modified_at)
    FROM files output
    WHERE output.folder = 'transformed-data' || raw.folder[len('raw-data') + 1:]
        AND ends_with(output.file_path, CASE WHEN raw.feed IN ('dated', 'quarterly') THEN '.parquet' ELSE '.csv' END)
) AS finished_at
FROM files raw
WHERE starts_with(file_path, 'raw-data/') AND ends_with(file_path, '.csv')

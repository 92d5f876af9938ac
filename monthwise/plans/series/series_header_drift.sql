WITH versions AS (
    SELECT file_path, fields, lag(file_path) OVER same_name AS previous_path, lag(fields) OVER same_name AS previous
    FROM {{raw_records}}
    WHERE row_no = 0
    WINDOW same_name AS (PARTITION BY feed, split_part(file_path, '/', -1) ORDER BY file_path)
), names AS (
    SELECT *, unnest(list_distinct(fields || previous)) AS column_name FROM versions WHERE previous_path IS NOT NULL
)
SELECT file_path, column_name, previous_path,
    CASE WHEN list_contains(fields, column_name) THEN 'added' ELSE 'removed' END AS change_kind
FROM names
WHERE list_contains(fields, column_name) != list_contains(previous, column_name)

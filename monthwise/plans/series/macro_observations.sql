-- Every dated number in the macro files.
WITH cells AS (
    FROM {{raw_cells}} WHERE feed = 'macro'
), dates AS (
    SELECT file_path, row_no, first(iso_date ORDER BY column_no) AS obs_date
    FROM cells
    WHERE series_code = 'DATE'
    GROUP BY ALL
)
SELECT series_code, obs_date, modified_at, file_path, row_no, column_no, amount
FROM cells JOIN dates USING (file_path, row_no)
WHERE obs_date IS NOT NULL AND amount IS NOT NULL

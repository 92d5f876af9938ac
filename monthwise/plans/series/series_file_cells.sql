WITH cells AS {{raw_cells}}, dates AS (
    SELECT file_path, row_no, min(column_no) AS date_no, first(period_end ORDER BY column_no) AS obs_date
    FROM cells
    WHERE lower(series_code) = 'date'
    GROUP BY ALL
)
SELECT file_path, row_no, column_no, feed, series_code, obs_date, amount
FROM cells JOIN dates USING (file_path, row_no)
WHERE obs_date IS NOT NULL AND column_no != date_no

WITH raw AS {{raw_cells}}, cells AS (
    SELECT file_path, row_no, column_no, series_code AS column_name, month_start, accepted.amount,
        CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN text END AS filled
    FROM {{periodic_cells}} accepted JOIN raw USING (file_path, row_no, series_code)
    WHERE file_path NOT IN (SELECT file_path FROM raw WHERE feed = 'quarterly' AND series_code = 'Date')
), typed AS (
    SELECT *, bool_or(filled IS NOT NULL AND amount IS NULL) OVER (PARTITION BY file_path, column_no) AS is_text
    FROM cells
)
SELECT file_path, row_no, column_no, column_name, month_start, is_text,
    CASE WHEN NOT is_text THEN amount END AS amount, CASE WHEN is_text THEN filled END AS cell_text
FROM typed

WITH faults AS (
    SELECT 'price' AS feed, batch || '/' || file_name AS source_name,
        replace(fault, 'bad_date', 'unreadable') || ' day for ticker ' || ticker AS reason
    FROM {{price_file_faults}}
    UNION ALL
    SELECT 'matrix', batch || '/' || file_name, concat('unreadable heading: ', heading)
    FROM {{sheet_headings}}
    WHERE period_date IS NULL
    UNION ALL
    SELECT 'macro', folder, reason FROM {{macro_folder_faults}}
    UNION ALL
    SELECT split_part(file_path, '/', 2), file_path, reason FROM {{periodic_file_faults}}
)
SELECT feed, source_name, min(reason) AS reason FROM faults GROUP BY ALL

-- The dated and quarterly files that lack their date column, repeat a header or hold an unreadable date.
WITH files AS (
    SELECT file_path, CASE WHEN starts_with(file_path, 'raw-data/dated/') THEN 'Date' ELSE 'date' END AS date_header
    FROM lake_files
    WHERE regexp_matches(file_path, '^raw-data/(dated|quarterly)/') AND ends_with(file_path, '.csv')
)
SELECT file_path,
    if(list_contains(fields, date_header), 'repeated header', 'no ' || date_header || ' column') AS reason
FROM files LEFT JOIN (FROM {{raw_records}} WHERE row_no = 0) USING (file_path)
WHERE fields IS NULL OR NOT list_contains(fields, date_header) OR list_unique(fields) < len(fields)
UNION
SELECT file_path, 'unreadable date: ' || text
FROM files JOIN {{raw_cells}} USING (file_path)
WHERE series_code = date_header AND text != '' AND CASE WHEN feed = 'dated' THEN iso_date ELSE period_end END IS NULL

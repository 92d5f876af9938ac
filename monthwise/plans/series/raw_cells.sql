-- One row per data row and header column, with its text read as a number, a date, and a date or quarter.
WITH records AS {{raw_records}}, headers AS (
    SELECT file_path, unnest(fields) AS series_code, generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM records
    WHERE row_no = 0
), texts AS (
    SELECT * EXCLUDE (fields), fields[column_no] AS text FROM records JOIN headers USING (file_path) WHERE row_no > 0
)
SELECT *,
    CASE WHEN regexp_full_match(text, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
        AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_cast(text AS DATE) END AS iso_date,
    CASE WHEN regexp_full_match(text, '\d{4}Q[1-4]')
        THEN last_day(make_date(text[:4]::INTEGER, 3 * text[6]::INTEGER, 1)) ELSE iso_date END AS period_end
FROM texts

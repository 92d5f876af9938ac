-- The headings under which a sheet has an amount, with their dates, which are null if unreadable.
SELECT DISTINCT batch, file_name, heading, split_part(heading, ' ', 1) AS day,
    CASE
        WHEN regexp_full_match(day, '\d{4}-\d\d?-\d\d?') THEN try_strptime(day, '%Y-%m-%d')
        WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')
    END::DATE AS period_date
FROM {{sheet_cells}}
WHERE amount IS NOT NULL

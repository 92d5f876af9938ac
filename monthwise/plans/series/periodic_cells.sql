-- The cells of the accepted dated and quarterly files, with their row's date and month.
WITH cells AS (
    SELECT *, series_code = CASE WHEN feed = 'dated' THEN 'Date' ELSE 'date' END AS is_date
    FROM {{raw_cells}} ANTI JOIN {{periodic_file_faults}} USING (file_path)
    WHERE feed IN ('dated', 'quarterly')
)
SELECT c.feed, file_path, row_no, c.series_code, d.period_end AS obs_date,
    date_trunc('month', d.period_end)::DATE AS month_start, c.amount
FROM cells c JOIN cells d USING (file_path, row_no)
WHERE d.is_date AND NOT c.is_date

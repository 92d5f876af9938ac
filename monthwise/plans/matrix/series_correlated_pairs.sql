WITH cells AS (
    SELECT * FROM {{finite_cells}} WHERE n_dates >= 3
)
SELECT batch, file_name, a.series_code AS series_a, b.series_code AS series_b, corr(a.amount, b.amount) AS correlation
FROM cells a JOIN cells b USING (batch, file_name, period_date)
WHERE a.series_code < b.series_code
GROUP BY ALL
HAVING min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount) AND abs(correlation) >= 0.95

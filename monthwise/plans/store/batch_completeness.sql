WITH inputs AS (
    SELECT 'epidemic' AS feed, batch, 1 AS input FROM case_reports
    UNION ALL SELECT 'epidemic', batch, 2 FROM vaccine_reports
    UNION ALL SELECT 'web', batch, CASE kind WHEN 'conversion' THEN 1 WHEN 'traffic' THEN 2 ELSE 0 END
    FROM {{routed_reports}}
)
SELECT feed, batch, count(*) FILTER (input = 1) AS first_rows, count(*) FILTER (input = 2) AS second_rows,
    count(*) FILTER (input = 0) AS skipped_rows, first_rows > 0 AND second_rows > 0 AS is_complete
FROM inputs
GROUP BY feed, batch

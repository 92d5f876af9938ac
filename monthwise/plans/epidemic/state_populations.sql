-- Each state's population, from its first risk row that has one.
SELECT province_state, arg_min(population, line_id) AS population
FROM risk_metrics
WHERE country = 'UNITED STATES' AND population IS NOT NULL AND province_state != 'z_total'
GROUP BY ALL

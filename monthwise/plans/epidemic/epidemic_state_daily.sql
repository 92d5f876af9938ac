WITH doses AS (
    SELECT * RENAME (line_id AS vaccine_line) FROM {{vaccine_daily_cleaned}}
), cases AS (
    SELECT * RENAME (line_id AS case_line) FROM {{case_daily_deltas}}
), paired AS (
    SELECT * FROM doses FULL JOIN cases USING (batch, province_state, report_date)
), named AS (
    SELECT * REPLACE (upper(province_state) AS province_state)
    FROM paired
    WHERE report_date IS NOT NULL AND batch IN (SELECT batch FROM doses INTERSECT SELECT batch FROM cases)
), metrics AS (
    SELECT province_state, risk_date AS report_date, line_id AS risk_line,
        CASE WHEN NOT isnan(inverse_risk_metric) THEN inverse_risk_metric END AS metric
    FROM risk_metrics
    WHERE country = 'UNITED STATES' AND population IS NOT NULL
)
SELECT batch, province_state, report_date, vaccine_line, case_line, risk_line,
    total_vaccinations, people_fully_vaccinated, people_partially_vaccinated,
    total_cases, total_deaths, new_cases, avg_new_cases_7, population,
    last_value(metric IGNORE NULLS) OVER (
        PARTITION BY batch, province_state ORDER BY report_date, vaccine_line, case_line, risk_line
    ) AS inverse_risk_metric
FROM named
JOIN {{state_populations}} USING (province_state)
LEFT JOIN metrics USING (province_state, report_date)

WITH metrics AS (
    SELECT * FROM risk_metrics WHERE country = 'UNITED STATES' AND NOT isnan(inverse_risk_metric)
)
SELECT c.line_id, batch, upper(c.province_state) AS province_state, report_date, risk_date, inverse_risk_metric,
    (report_date - risk_date)::INTEGER AS age_days
FROM case_reports c
LEFT JOIN metrics m ON m.province_state = upper(c.province_state) AND risk_date <= report_date
WHERE country_region = 'US' AND c.province_state IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY risk_date DESC, m.line_id DESC) = 1

WITH reported AS (
    SELECT batch, province_state, report_date, arg_max(confirmed, line_id) AS confirmed
    FROM {{state_case_reports}}
    WHERE confirmed IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT batch, province_state,
        unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM reported
    GROUP BY batch, province_state
), filled AS (
    SELECT batch, province_state, report_date, confirmed IS NOT NULL AS is_reported,
        last_value(confirmed IGNORE NULLS) OVER (PARTITION BY batch, province_state ORDER BY report_date) AS total_cases
    FROM days LEFT JOIN reported USING (batch, province_state, report_date)
)
SELECT *,
    (total_cases - lag(total_cases, 7) OVER state) / 7 AS avg_new_cases_7d
FROM filled
WINDOW state AS (PARTITION BY batch, province_state ORDER BY report_date)

WITH changes AS (
    SELECT *, confirmed - coalesce(lag(confirmed) OVER state, 0) AS change, coalesce(change < 0, false) AS is_correction
    FROM {{state_case_reports}}
    WINDOW state AS (PARTITION BY batch, province_state ORDER BY report_date, line_id)
), deltas AS (
    SELECT *, min(report_date) FILTER (NOT is_correction) OVER (PARTITION BY batch, province_state) AS first_date,
        CASE WHEN is_correction OR report_date = first_date THEN 0 ELSE change END AS new_cases
    FROM changes
)
SELECT line_id, batch, province_state, report_date, confirmed AS total_cases, deaths AS total_deaths, new_cases,
    CASE WHEN count(new_cases) OVER seven = 7 THEN avg(new_cases) OVER seven END AS avg_new_cases_7
FROM deltas
WINDOW seven AS (PARTITION BY batch, province_state ORDER BY report_date, line_id ROWS 6 PRECEDING)
QUALIFY NOT is_correction

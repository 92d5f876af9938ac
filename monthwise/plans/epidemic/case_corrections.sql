SELECT line_id, batch, province_state, report_date, confirmed, lag(line_id) OVER state AS previous_line,
    coalesce(lag(confirmed) OVER state, 0) AS previous_confirmed, previous_confirmed - confirmed AS fall
FROM {{state_case_reports}}
WINDOW state AS (PARTITION BY batch, province_state ORDER BY report_date, line_id)
QUALIFY fall > 0

WITH totals AS (
    SELECT province_state, report_date, last(confirmed ORDER BY batch, line_id) AS total_cases
    FROM {{state_case_reports}}
    WHERE confirmed IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *,
        coalesce(total_cases - lag(total_cases) OVER (PARTITION BY province_state ORDER BY report_date), 0) AS change
    FROM totals
)
SELECT * EXCLUDE (change), greatest(change, 0) AS new_cases, change < 0 AS is_correction FROM changes

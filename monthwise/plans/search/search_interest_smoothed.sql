WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY week_start_date) AS step FROM {{weekly_interest}}
), smoothed AS (
    SELECT *, interest::DOUBLE AS smooth_level, 0::DOUBLE AS smooth_trend FROM weeks WHERE step = 1
    UNION ALL
    SELECT w.*, 0.3 * w.interest + 0.7 * (s.smooth_level + s.smooth_trend) AS new_level,
        0.1 * (new_level - s.smooth_level) + 0.9 * s.smooth_trend
    FROM smoothed s JOIN weeks w ON w.category = s.category AND w.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed

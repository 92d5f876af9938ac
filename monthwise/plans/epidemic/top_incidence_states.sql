WITH closing AS (
    SELECT batch, upper(province_state) AS province_state, date_trunc('month', report_date)::DATE AS month_start,
        last(confirmed ORDER BY report_date, line_id) AS total
    FROM case_reports
    WHERE country_region = 'US' AND report_date IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT batch, now.month_start, province_state, now.total - earlier.total AS new_cases, population,
        100000 * new_cases / population AS per_100k
    FROM closing now
    JOIN closing earlier USING (batch, province_state)
    JOIN {{state_populations}} USING (province_state)
    WHERE earlier.month_start + INTERVAL 1 MONTH = now.month_start AND population > 0
)
SELECT batch, month_start,
    row_number() OVER (PARTITION BY batch, month_start ORDER BY per_100k DESC, province_state)::INTEGER AS rank_no,
    province_state, new_cases, population, per_100k
FROM rated
QUALIFY rank_no <= 10

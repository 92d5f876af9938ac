WITH reported AS (
    SELECT batch, upper(province_state) AS province_state, true AS is_case
    FROM case_reports
    WHERE country_region = 'US' AND province_state != 'Recovered'
    UNION ALL
    SELECT batch, upper(province_state), false FROM {{vaccine_daily_cleaned}} WHERE province_state IS NOT NULL
)
SELECT batch, province_state, count(*) FILTER (is_case) AS case_rows, count(*) FILTER (NOT is_case) AS vaccine_rows
FROM reported ANTI JOIN {{state_populations}} USING (province_state)
GROUP BY ALL

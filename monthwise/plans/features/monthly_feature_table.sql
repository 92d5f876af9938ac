WITH weather AS (
    SELECT obs_month AS month_start, avg(tavg) AS avg_tavg, avg(prcp) AS avg_prcp
    FROM {{weather_latest_merge}}
    GROUP BY ALL
), epidemic AS (
    SELECT month_start, total_cases, total_vaccinations_per_hundred
    FROM {{epidemic_monthly}}
    QUALIFY batch = max(batch) OVER (PARTITION BY month_start)
), searches AS (
    SELECT month_start, sum(interest_web)::BIGINT AS interest_web FROM {{search_interest_monthly}} GROUP BY ALL
), market AS (
    SELECT month_start, first(midpoint ORDER BY batch DESC, file_name) AS benchmark_midpoint
    FROM {{market_monthly}}
    WHERE ticker = '^QZ9X' AND midpoint IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM weather
FULL JOIN epidemic USING (month_start)
FULL JOIN {{latest_total_traffic}} USING (month_start)
FULL JOIN searches USING (month_start)
FULL JOIN market USING (month_start)

WITH scores AS (
    SELECT datediff('month', s.month_start, t.month_start)::INTEGER AS lead_months, category,
        count(*) AS n_months, corr(interest_web, total_traffic) AS correlation
    FROM {{search_interest_monthly}} s
    JOIN {{latest_total_traffic}} t ON datediff('month', s.month_start, t.month_start) BETWEEN 0 AND 3
    WHERE total_traffic IS NOT NULL AND day(t.month_start) = 1
    GROUP BY ALL
    HAVING n_months >= 12 AND min(interest_web) < max(interest_web) AND min(total_traffic) < max(total_traffic)
)
SELECT lead_months,
    row_number() OVER (PARTITION BY lead_months ORDER BY round(abs(correlation), 9) DESC, category)::INTEGER AS rank_no,
    category, n_months, correlation
FROM scores
QUALIFY rank_no <= 20

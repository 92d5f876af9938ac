WITH kept AS (
    FROM {{routed_reports}}
    WHERE kind = 'traffic' AND site IS NOT NULL AND time_period IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY batch, site, time_period, channel)
)
SELECT batch, site, time_period,
    max(amount) FILTER (channel = 'Direct') AS direct,
    max(amount) FILTER (channel = 'Organic Search') AS organic_search,
    max(amount) FILTER (channel = 'Paid Search') AS paid_search,
    max(amount) FILTER (channel = 'Referrals') AS referrals,
    max(amount) FILTER (channel = 'Social') AS social,
    max(amount) FILTER (channel = 'Email') AS email,
    coalesce(sum(amount), 0) AS total_traffic,
    count(*) FILTER (channel_traffic = '<5,000.00') AS n_censored
FROM kept
GROUP BY ALL

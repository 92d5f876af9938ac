SELECT batch, conversion_name, time_period, line_id, visits,
    converted_visits, conversion_rate, count(*) OVER copies AS n_copies
FROM {{routed_reports}}
WHERE kind = 'conversion' AND site != 'Group Average' AND time_period IS NOT NULL
    AND (site != 'bazaar.example' OR segment IS NOT NULL)
WINDOW copies AS (PARTITION BY batch, conversion_name, time_period)
QUALIFY line_id = min(line_id) OVER copies

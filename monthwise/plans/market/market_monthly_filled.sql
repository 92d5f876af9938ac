SELECT batch, file_name, ticker, month_start,
    max(month_start) FILTER (midpoint IS NOT NULL) OVER history AS source_month,
    last_value(midpoint IGNORE NULLS) OVER history AS midpoint
FROM {{market_monthly}}
WINDOW history AS (PARTITION BY batch, file_name, ticker ORDER BY month_start)

SELECT batch, ticker, month_start,
    first(midpoint ORDER BY quote_date, midpoint DESC) AS first_midpoint,
    last(midpoint ORDER BY quote_date, midpoint) AS last_midpoint,
    min(midpoint) AS min_midpoint, max(midpoint) AS max_midpoint
FROM {{dated_quotes}}
WHERE quote_date IS NOT NULL AND midpoint IS NOT NULL
GROUP BY ALL

WITH keys AS (
    SELECT 'price' AS feed, batch, ticker AS key_value FROM price_quotes
    UNION ALL SELECT 'web', batch, site FROM web_reports
    UNION ALL SELECT 'search', batch, category FROM search_interest
)
SELECT feed, batch, key_value, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feed, batch) AS row_share
FROM keys
WHERE key_value IS NOT NULL
GROUP BY feed, batch, key_value

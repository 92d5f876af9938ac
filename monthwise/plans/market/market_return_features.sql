WITH closes AS (
    SELECT ticker, quote_date, month_start, last(close_price ORDER BY batch, close_price) AS price
    FROM {{dated_quotes}}
    WHERE quote_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
    GROUP BY ALL
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY ticker ORDER BY quote_date)) AS move
    FROM closes
    QUALIFY move IS NOT NULL
)
SELECT ticker, month_start, count(*) AS n_returns, sum(move) AS log_return, stddev_samp(move) AS volatility,
    CASE WHEN count(market) >= 3 AND min(market) < max(market) THEN regr_slope(move, market) END AS beta
FROM moves
LEFT JOIN (SELECT quote_date, move AS market FROM moves WHERE ticker = '^QZ9X') USING (quote_date)
GROUP BY ticker, month_start

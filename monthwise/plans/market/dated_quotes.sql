-- The quotes that have a ticker and a time, with their day and midpoint.
SELECT batch, file_name, ticker, close_price,
    [CASE WHEN NOT isnan(price) THEN price END FOR price IN [open_price, close_price]] AS prices,
    left(quote_time, 10) AS day_text,
    CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') THEN try_cast(day_text AS DATE) END AS quote_date,
    date_trunc('month', quote_date)::DATE AS month_start,
    list_avg(prices) AS midpoint
FROM price_quotes
WHERE ticker IS NOT NULL AND quote_time IS NOT NULL

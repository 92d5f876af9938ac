-- Per category and week, the largest web interest in the newest batch that has one.
SELECT category, week_start_date, last(trends ORDER BY batch, trends) AS interest
FROM search_interest
WHERE category IS NOT NULL AND week_start_date IS NOT NULL AND trends IS NOT NULL
GROUP BY ALL

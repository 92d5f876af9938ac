WITH quotes AS {{accepted_quotes}}
SELECT batch, file_name, quote_date, list(midpoint ORDER BY ticker) AS midpoints
FROM (SELECT DISTINCT batch, file_name, ticker FROM quotes)
JOIN (SELECT DISTINCT batch, file_name, quote_date FROM quotes) USING (batch, file_name)
LEFT JOIN quotes USING (batch, file_name, ticker, quote_date)
GROUP BY ALL

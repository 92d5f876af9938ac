SELECT batch, file_name, ticker, day_text, CASE WHEN quote_date IS NULL THEN 'bad_date' ELSE 'repeated' END AS fault,
    count(*) AS n_rows, count(DISTINCT prices) AS n_versions
FROM {{dated_quotes}}
GROUP BY batch, file_name, ticker, day_text, quote_date
HAVING quote_date IS NULL OR n_rows > 1

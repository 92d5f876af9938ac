WITH mentions AS (
    SELECT ticker, batch FROM price_quotes
    UNION ALL BY NAME
    SELECT series_code AS ticker, entry_id, series_label FROM series_labels WHERE feed = 'price'
), tickers AS (
    SELECT ticker, count(batch) AS n_quotes, count(entry_id) AS n_entries,
        coalesce(last(series_label ORDER BY entry_id NULLS FIRST), ticker) AS series_name
    FROM mentions
    WHERE ticker IS NOT NULL
    GROUP BY ticker
)
SELECT *, count(*) OVER (PARTITION BY lower(series_name)) > 1 AS name_shared FROM tickers

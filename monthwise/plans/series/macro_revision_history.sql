WITH deliveries AS (
    SELECT series_code, obs_date, modified_at, last(amount ORDER BY file_path, row_no, column_no) AS amount
    FROM {{macro_observations}}
    GROUP BY ALL
), starts AS (
    FROM deliveries
    QUALIFY amount IS DISTINCT FROM lag(amount) OVER (PARTITION BY series_code, obs_date ORDER BY modified_at)
)
SELECT series_code, obs_date, row_number() OVER history::INTEGER AS version_no, amount,
    modified_at AS valid_from, lead(modified_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY series_code, obs_date ORDER BY modified_at)

WITH labels AS (
    SELECT new_mnemonic AS series_code, batch, last(short_label ORDER BY line_id) AS series_label
    FROM matrix_rows
    WHERE new_mnemonic IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT *
    FROM labels
    WINDOW history AS (PARTITION BY series_code ORDER BY batch)
    QUALIFY row_number() OVER history = 1 OR series_label IS DISTINCT FROM lag(series_label) OVER history
)
SELECT series_code, batch AS valid_from,
    lead(batch) OVER (PARTITION BY series_code ORDER BY batch) AS valid_to, series_label
FROM starts

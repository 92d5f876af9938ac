WITH entries AS (
    SELECT series_code, series_label, NULL::DATE AS batch, entry_id AS place FROM series_labels WHERE feed = 'matrix'
    UNION ALL
    SELECT new_mnemonic, short_label, batch, line_id FROM matrix_rows
)
SELECT series_code, series_label, batch
FROM entries
WHERE series_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_code ORDER BY batch DESC NULLS LAST, place DESC) = 1

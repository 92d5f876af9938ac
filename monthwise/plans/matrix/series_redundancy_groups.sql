WITH RECURSIVE pairs AS MATERIALIZED {{series_correlated_pairs}}, links AS MATERIALIZED (
    SELECT batch, file_name, series_a AS series_code, series_b AS neighbour FROM pairs
    UNION ALL
    SELECT batch, file_name, series_b, series_a FROM pairs
), reached AS (
    SELECT batch, file_name, series_code, series_code AS origin_code, line_id AS origin_line FROM {{finite_cells}}
    UNION
    SELECT batch, file_name, neighbour, origin_code, origin_line
    FROM reached JOIN links USING (batch, file_name, series_code)
)
SELECT batch, file_name, series_code, arg_min(origin_code, origin_line) AS leader_code, count(*) AS group_size
FROM reached
GROUP BY ALL

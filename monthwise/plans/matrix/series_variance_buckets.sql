WITH scaled AS (
    SELECT *,
        coalesce(amount / nullif(sqrt(sum(amount * amount) OVER same_date), 0), 0) AS share
    FROM {{finite_cells}}
    WHERE n_dates >= 2
    WINDOW same_date AS (PARTITION BY batch, file_name, period_date)
), ranked AS (
    SELECT batch, file_name, series_code, var_samp(share ORDER BY period_date) AS scaled_variance,
        row_number() OVER (PARTITION BY batch, file_name ORDER BY scaled_variance DESC, line_id) AS rank_no,
        count(*) OVER (PARTITION BY batch, file_name) AS n
    FROM scaled
    GROUP BY batch, file_name, series_code, line_id
)
SELECT * EXCLUDE (n),
    CASE WHEN rank_no = 1 THEN 0 ELSE ceil(100 * (rank_no - 1) / (n - 1)) - 1 END::INTEGER AS bucket_no
FROM ranked

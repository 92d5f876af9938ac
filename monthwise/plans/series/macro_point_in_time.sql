SELECT as_of, series_code, obs_date, amount, file_path
FROM {{macro_observations}}
JOIN (SELECT make_date(2023, unnest([3, 4, 5, 6]), 1) AS as_of) ON epoch_us(modified_at) < epoch_us(as_of)
QUALIFY row_number() OVER (
    PARTITION BY as_of, series_code ORDER BY obs_date DESC,
        modified_at DESC, file_path DESC, row_no DESC, column_no DESC
) = 1

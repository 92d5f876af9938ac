-- The non-blank records of every raw CSV file, split into fields. The header is row 0.
WITH records AS (
    SELECT file_path, modified_at,
        [line FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^\r\n])+') IF trim(line, E' \t') != ''] AS lines
    FROM lake_files
    WHERE starts_with(file_path, 'raw-data/') AND ends_with(file_path, '.csv')
), numbered AS (
    SELECT file_path, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no FROM records
)
SELECT file_path, modified_at, split_part(file_path, '/', 2) AS feed,
    regexp_replace(file_path, '/[^/]*$', '') AS folder, row_no,
    [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS fields
FROM numbered

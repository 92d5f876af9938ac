-- Everything that rejects a macro folder.
SELECT folder, n_date_columns || ' DATE columns' AS reason FROM {{macro_headers}} WHERE n_date_columns != 1
UNION
SELECT folder, 'repeated series ' || code
FROM (SELECT folder, unnest(codes) AS code FROM {{macro_headers}})
GROUP BY folder, code
HAVING count(*) > 1
UNION
SELECT folder, CASE WHEN count(iso_date) < count(*) THEN 'empty or unreadable date' ELSE 'repeated date' END
FROM {{raw_cells}}
WHERE feed = 'macro' AND series_code = 'DATE'
GROUP BY folder, file_path
HAVING count(DISTINCT iso_date) < count(*)

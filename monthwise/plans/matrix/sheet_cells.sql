-- The cells of the rows that hold a series, with their place in the row and NaN as null.
SELECT batch, file_name, line_id, place, cell.heading, CASE WHEN NOT isnan(cell.amount) THEN cell.amount END AS amount
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM matrix_rows)
WHERE new_mnemonic != 'Month_Starting_Date'

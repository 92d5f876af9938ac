-- The settled cells of the series that are finite throughout, with the sheet's number of dates.
SELECT *, count(*) OVER series AS n_dates
FROM {{settled_cells}}
WINDOW series AS (PARTITION BY line_id)
QUALIFY bool_and(coalesce(isfinite(amount), false)) OVER series

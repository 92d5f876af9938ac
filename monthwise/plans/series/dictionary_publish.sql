SELECT feed, entry_id, series_code, series_label
FROM series_labels
WHERE feed IN ('dated', 'quarterly') AND feed IN (SELECT feed FROM {{pending_batches}})

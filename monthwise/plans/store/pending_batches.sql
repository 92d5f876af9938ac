SELECT file_path, feed, folder, count(*) OVER (PARTITION BY folder) AS files_in_folder
FROM {{raw_file_states}}
WHERE finished_at IS NULL

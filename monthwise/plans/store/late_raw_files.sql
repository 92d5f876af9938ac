SELECT file_path, folder, modified_at, finished_at FROM {{raw_file_states}} WHERE modified_at > finished_at

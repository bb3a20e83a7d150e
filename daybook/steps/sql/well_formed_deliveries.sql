SELECT file_path, arrived_at, folder_day FROM ${route_landed_files} WHERE outcome <> 'bad_path'

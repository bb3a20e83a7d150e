SELECT * FROM ${checked_records}
QUALIFY count(problem) OVER (PARTITION BY file_path, arrived_at) = 0

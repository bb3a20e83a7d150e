SELECT file_path, arrived_at, record_no, table_name FROM ${checked_records}

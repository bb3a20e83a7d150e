-- Every landed record with its route and decoded fields; the fields are null if quoting is broken.
SELECT file_path, arrived_at, record_no, folder_day, table_name,
    CASE WHEN regexp_full_match(csv_record || ',', '(("([^"]|"")*"|[^",]*),)+')
    THEN list_transform(
        regexp_extract_all(csv_record || ',', '("([^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(
            CASE WHEN starts_with(field, '"')
                THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END,
            ''
        )
    ) END AS fields
FROM landed_records JOIN ${route_landed_files} USING (file_path, arrived_at)

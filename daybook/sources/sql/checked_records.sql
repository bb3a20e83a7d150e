-- The data records of routed deliveries, each with its problem if it has one.
WITH mistyped AS (
    SELECT file_path, arrived_at, record_no, arg_min(names[field_no], field_no) AS column_name
    FROM ${record_cells} JOIN ${declared_tables} USING (table_name)
    WHERE field IS NOT NULL AND NOT CASE
        WHEN names[field_no] IN ('coin', 'exp', 'impact_point', 'quantity', 'stock') THEN is_bigint
        WHEN names[field_no] IN ('price', 'total') THEN is_double
        WHEN regexp_full_match(names[field_no], '.*_at|date_.*|timestamp') THEN is_time
        ELSE true END
    GROUP BY ALL
)
SELECT records.*,
    CASE WHEN len(fields) = len(names) THEN column_name ELSE 'shape' END AS problem
FROM ${split_records} AS records
JOIN ${declared_tables} USING (table_name)
LEFT JOIN mistyped USING (file_path, arrived_at, record_no)
WHERE record_no <> 0

WITH positions AS (
    SELECT file_path, arrived_at, table_name, names, coalesce(fields, []) AS header,
        unnest(range(1, greatest(len(names), len(fields)) + 1))::INT AS field_no
    FROM ${route_landed_files}
    JOIN ${declared_tables} USING (table_name)
    LEFT JOIN (FROM ${split_records} WHERE record_no = 0) USING (file_path, arrived_at, table_name)
)
SELECT file_path, arrived_at, field_no, table_name,
    names[field_no] AS declared_name, header[field_no] AS header_name,
    CASE WHEN field_no > len(header) THEN 'missing'
        WHEN field_no > len(names) THEN 'extra'
        WHEN list_contains(names, header_name) THEN 'moved'
        ELSE 'unknown' END AS drift
FROM positions
WHERE (declared_name = header_name) IS NOT TRUE

WITH cells AS ${record_cells}
SELECT header.file_path, header.arrived_at, header.field_no::INT AS field_no,
    header.field AS column_name, count(cell.field) AS filled_values,
    CASE WHEN bool_and(cell.is_bigint) THEN 'bigint'
        WHEN bool_and(cell.is_double) THEN 'double'
        WHEN bool_and(cell.is_time) THEN 'ts'
        ELSE 'string' END AS inferred_type
FROM cells AS header
LEFT JOIN (FROM cells WHERE record_no <> 0 AND field IS NOT NULL) AS cell
    USING (file_path, arrived_at, width, field_no)
WHERE header.record_no = 0 AND regexp_full_match(header.file_path, '\d{4}-\d\d-\d\d/[^/]+\.csv')
GROUP BY 1, 2, 3, 4

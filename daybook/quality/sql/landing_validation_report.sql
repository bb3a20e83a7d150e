WITH records AS (
    SELECT *, if(problem IS NULL, fields[1], NULL) AS row_id,
        count(*) OVER (PARTITION BY file_path, arrived_at, row_id) AS copies
    FROM ${checked_records}
)
SELECT file_path, arrived_at, table_name, data_records,
    count(*) FILTER (problem = 'shape') AS misshapen_records,
    count(*) FILTER (problem <> 'shape') AS mistyped_records,
    min(record_no) FILTER (problem IS NOT NULL) AS first_bad_record_no,
    count(DISTINCT row_id) FILTER (copies > 1 AND outcome = 'upsert') AS repeated_ids,
    count(problem) = 0 AS sound
FROM ${route_landed_files} LEFT JOIN records USING (file_path, arrived_at, table_name)
WHERE table_name IS NOT NULL
GROUP BY ALL

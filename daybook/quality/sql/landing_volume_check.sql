WITH files AS (
    SELECT * FROM ${route_landed_files}
    WHERE table_name IS NOT NULL
    QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_path)
), days AS (
    SELECT table_name, folder_day, sum(data_records)::BIGINT AS data_records FROM files GROUP BY ALL
)
SELECT *, median(data_records) OVER (PARTITION BY table_name) AS median_records,
    CASE WHEN data_records < median_records / 2 THEN 'low'
        WHEN data_records > median_records * 2 THEN 'high'
        ELSE 'usual' END AS verdict
FROM days

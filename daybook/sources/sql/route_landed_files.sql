WITH files AS (
    SELECT file_path, arrived_at, count(*) FILTER (record_no <> 0) AS data_records,
        CASE WHEN regexp_full_match(file_path, '\d{4}-\d\d-\d\d/[^/]+\.csv')
            THEN left(file_path, 10) END AS folder_day
    FROM landed_records
    GROUP BY file_path, arrived_at
), routed AS (
    SELECT files.*, table_name
    FROM files LEFT JOIN ${declared_tables} ON folder_day IS NOT NULL
        AND (contains(file_path, table_name) OR contains(file_path, replace(table_name, '_', '-')))
    QUALIFY row_number() OVER (
        PARTITION BY file_path, arrived_at ORDER BY length(table_name) DESC, table_name
    ) = 1
)
SELECT file_path, arrived_at, folder_day, table_name,
    CASE WHEN folder_day IS NULL THEN 'bad_path'
        WHEN table_name IS NULL THEN 'no_table'
        WHEN starts_with(table_name, 'transformed_') THEN 'append'
        ELSE 'upsert' END AS outcome,
    data_records
FROM routed

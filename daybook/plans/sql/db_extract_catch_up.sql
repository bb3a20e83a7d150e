WITH files AS (
    SELECT unnest(range(DATE '2024-06-15', DATE '2024-08-26', INTERVAL 1 DAY))::DATE AS run_day,
        table_name
    FROM ${declared_tables}
    WHERE table_name NOT IN ('admins', 'vouchers') AND NOT starts_with(table_name, 'transformed_')
)
SELECT run_day, files.table_name, count(row_id) AS extracted_rows,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
    count(DISTINCT row_id) AS published_rows
FROM files LEFT JOIN ${source_rows} AS source ON source.table_name = files.table_name AND
    CASE WHEN run_day = DATE '2024-06-15' THEN least(created_at, updated_at)::DATE <= run_day
        ELSE run_day IN (created_at::DATE, updated_at::DATE) END
GROUP BY ALL

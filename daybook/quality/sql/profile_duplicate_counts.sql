WITH groups AS (
    SELECT table_name, count(*) AS copies FROM ${source_rows} GROUP BY table_name, cells
    UNION ALL
    SELECT 'app_logs', copies FROM (SELECT *, count(*) AS copies FROM app_logs GROUP BY ALL)
)
SELECT table_name, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    sum(copies - 1)::BIGINT AS duplicate_rows, max(copies) AS max_copies
FROM groups
GROUP BY ALL

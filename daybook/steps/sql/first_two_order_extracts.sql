SELECT landing_day, row_id AS transactions_id, created_at, updated_at
FROM (
    SELECT DATE '2024-06-15' AS landing_day, * FROM ${db_first_run_extract}
    UNION ALL
    SELECT DATE '2024-06-16', * FROM ${db_daily_extract}
)
WHERE table_name = 'transactions'

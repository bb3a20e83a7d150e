WITH versions AS (
    SELECT * FROM ${csv_declared_read}
    QUALIFY count(problem) OVER (PARTITION BY file_path, arrived_at) = 0
    UNION ALL BY NAME
    SELECT DISTINCT id AS transactions_id, date_trunc('second', COLUMNS('_at$')), total, coin,
        nullif(COLUMNS('_id$|address|status|payment_method|snap_url'), '')
    FROM db_transactions
), paired AS (
    SELECT *, lag(versions) OVER (
        PARTITION BY transactions_id ORDER BY arrived_at NULLS FIRST, file_path, record_no
    ) AS was
    FROM versions
), compared AS (
    SELECT *, concat_ws(',',
        if(created_at IS DISTINCT FROM was.created_at, 'created_at', NULL),
        if(updated_at IS DISTINCT FROM was.updated_at, 'updated_at', NULL),
        if(deleted_at IS DISTINCT FROM was.deleted_at, 'deleted_at', NULL),
        if(voucher_id IS DISTINCT FROM was.voucher_id, 'voucher_id', NULL),
        if(user_id IS DISTINCT FROM was.user_id, 'user_id', NULL),
        if(address IS DISTINCT FROM was.address, 'address', NULL),
        if(total IS DISTINCT FROM was.total, 'total', NULL),
        if(status IS DISTINCT FROM was.status, 'status', NULL),
        if(payment_method IS DISTINCT FROM was.payment_method, 'payment_method', NULL),
        if(snap_url IS DISTINCT FROM was.snap_url, 'snap_url', NULL),
        if(coin IS DISTINCT FROM was.coin, 'coin', NULL)
    ) AS differing
    FROM paired
)
SELECT file_path, arrived_at, record_no, transactions_id,
    CASE WHEN was IS NULL THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END
        AS change_kind,
    if(change_kind = 'update', differing, NULL) AS changed_columns,
    coalesce(updated_at < was.updated_at, false) AS stale
FROM compared
WHERE file_path IS NOT NULL AND transactions_id IS NOT NULL

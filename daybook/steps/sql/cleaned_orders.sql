SELECT id AS transactions_id, date_trunc('second', COLUMNS('_at$')),
    * EXCLUDE (id, created_at, updated_at, deleted_at)
FROM (SELECT DISTINCT * FROM db_transactions)

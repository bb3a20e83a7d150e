SELECT DISTINCT id AS transaction_items_id, date_trunc('second', COLUMNS('_at$')),
    transaction_id, product_id, quantity, strftime(created_at, '%Y-%m') AS created_month
FROM db_transaction_items

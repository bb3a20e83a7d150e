SELECT DISTINCT orders.id AS transaction_id, user_id, line.id AS line_id, product_id, quantity
FROM db_transactions AS orders
LEFT JOIN db_transaction_items AS line ON line.transaction_id = orders.id

SELECT DISTINCT transaction_id AS basket, product_id AS item
FROM db_transaction_items
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL

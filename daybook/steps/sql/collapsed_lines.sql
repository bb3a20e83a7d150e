SELECT DISTINCT transaction_id, product_id, quantity FROM db_transaction_items

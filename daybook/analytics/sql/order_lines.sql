SELECT DISTINCT line.id AS line_id, product_id, quantity, orders.*
FROM db_transaction_items AS line JOIN ${distinct_orders} AS orders ON orders.id = transaction_id

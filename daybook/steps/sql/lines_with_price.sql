SELECT DISTINCT line.id AS line_id, transaction_id, product_id, quantity, price
FROM db_transaction_items AS line LEFT JOIN db_products ON db_products.id = product_id

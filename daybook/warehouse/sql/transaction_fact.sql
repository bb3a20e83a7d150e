-- The including statement defines the four tables, each keyed by `id`.
SELECT DISTINCT orders.id AS transactions_id, orders.user_id AS users_id, orders.voucher_id,
    line.product_id, link.id AS product_impact_categories_id, price, quantity,
    quantity * price AS price_per_transaction_items
FROM transactions AS orders
LEFT JOIN transaction_items AS line ON line.transaction_id = orders.id
LEFT JOIN products ON products.id = line.product_id
LEFT JOIN product_impact_categories AS link ON link.product_id = products.id

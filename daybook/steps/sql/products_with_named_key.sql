SELECT * RENAME (id AS products_id) FROM db_products

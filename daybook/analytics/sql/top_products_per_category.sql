WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM db_transaction_items)
    GROUP BY ALL
)
SELECT impact_categories_id,
    (row_number() OVER (PARTITION BY impact_categories_id ORDER BY units DESC, product_id))::INT
        AS place,
    product_id, product_name, units
FROM sold
JOIN (SELECT DISTINCT id AS product_id, name AS product_name FROM db_products) USING (product_id)
JOIN ${product_categories} USING (product_id)
WHERE units > 0
QUALIFY place <= 10

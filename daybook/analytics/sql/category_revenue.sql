WITH shares AS (
    SELECT order_month, impact_categories_id, category_name,
        quantity * price / count(*) OVER (PARTITION BY line_id) AS share
    FROM ${order_lines}
    JOIN (SELECT DISTINCT id AS product_id, price FROM db_products) USING (product_id)
    LEFT JOIN ${product_categories} USING (product_id)
    WHERE quantity * price IS NOT NULL
)
SELECT order_month, impact_categories_id, category_name, count(*) AS line_count,
    sum(share) AS revenue
FROM shares
GROUP BY ALL

WITH impact AS (
    SELECT product_id, sum(impact_point)::BIGINT AS impact_points,
        string_agg(DISTINCT category_name, '|' ORDER BY category_name) AS category_names
    FROM ${product_categories}
    GROUP BY ALL
)
SELECT line_id AS transaction_items_id, id AS transactions_id, order_date, status, user_id, gender,
    membership, product_id, name AS product_name, quantity, quantity * price AS amount,
    category_names, impact_points
FROM ${order_lines}
LEFT JOIN (SELECT DISTINCT id AS user_id, gender, membership FROM db_users) USING (user_id)
LEFT JOIN (SELECT DISTINCT id AS product_id, name, price FROM db_products) USING (product_id)
LEFT JOIN impact USING (product_id)

WITH summed AS (
    SELECT orders.id AS transactions_id, total, count(line.id) AS line_count,
        count(line.id) - count(quantity * price) AS unpriced_lines,
        coalesce(sum(quantity * price), 0) AS line_amount
    FROM (SELECT DISTINCT * FROM db_transactions) AS orders
    LEFT JOIN (SELECT DISTINCT * FROM db_transaction_items) AS line ON transaction_id = orders.id
    LEFT JOIN (SELECT DISTINCT * FROM db_products) AS product ON product.id = product_id
    GROUP BY ALL
)
SELECT *,
    CASE WHEN line_count = 0 THEN 'no_lines'
        WHEN total IS NULL OR unpriced_lines > 0 THEN 'incomplete'
        WHEN abs(total - line_amount) <= 0.005 THEN 'equal'
        WHEN total < line_amount THEN 'charged_less'
        ELSE 'charged_more' END AS verdict
FROM summed

WITH sold AS (
    SELECT product_id, stock,
        coalesce(
            sum(quantity) FILTER (order_date BETWEEN DATE '2024-07-29' AND DATE '2024-08-25'), 0
        )::BIGINT AS units_28d,
        max(order_date) AS last_sold_on
    FROM (SELECT DISTINCT id AS product_id, stock FROM db_products)
    LEFT JOIN ${order_lines} USING (product_id)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN stock IS NOT NULL AND units_28d > 0
        THEN greatest(stock, 0)::DOUBLE * 28 / units_28d END AS days_of_cover
FROM sold

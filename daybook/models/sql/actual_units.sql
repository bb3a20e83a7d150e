-- What each category sold on each forecast day.
WITH wanted AS (
    SELECT DISTINCT id AS impact_categories_id,
        unnest(range(DATE '2024-08-12', DATE '2024-08-26', INTERVAL 1 DAY))::DATE AS order_date
    FROM db_impact_categories
), sold AS (
    SELECT * FROM ${order_lines} JOIN ${product_categories} USING (product_id)
)
SELECT impact_categories_id, order_date AS forecast_date,
    coalesce(sum(quantity), 0)::BIGINT AS actual_units
FROM wanted LEFT JOIN sold USING (impact_categories_id, order_date)
GROUP BY ALL

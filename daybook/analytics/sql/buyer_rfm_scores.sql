WITH buyers AS (
    SELECT user_id, (DATE '2024-08-26' - max(order_date))::INT AS recency_days,
        count(*) AS order_count, coalesce(sum(floor(total)::BIGINT), 0)::BIGINT AS spend
    FROM ${distinct_orders}
    WHERE user_id IS NOT NULL AND order_date < DATE '2024-08-26'
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers

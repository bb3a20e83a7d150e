WITH orders AS ${distinct_orders}, calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM orders
), daily AS (
    SELECT order_date, count(id) AS order_count, count(DISTINCT user_id) AS buyers,
        coalesce(sum(total), 0) AS revenue
    FROM calendar LEFT JOIN orders USING (order_date)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY order_date) AS revenue_to_date
FROM daily

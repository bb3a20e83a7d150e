SELECT grouping(order_month, status, payment_method)::INT AS rolled_up,
    order_month, status, payment_method, count(*) AS order_count,
    count(DISTINCT user_id) AS buyers, coalesce(sum(total), 0) AS revenue
FROM ${distinct_orders}
GROUP BY CUBE (order_month, status, payment_method)
HAVING count(*) > 0

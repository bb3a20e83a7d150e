-- Earlier buyers, and whether they ordered in the held-out weeks.
SELECT user_id, bool_or(order_date BETWEEN DATE '2024-07-29' AND DATE '2024-08-25') AS ordered_again
FROM ${distinct_orders}
WHERE user_id IS NOT NULL
GROUP BY ALL
HAVING min(order_date) < DATE '2024-07-29'

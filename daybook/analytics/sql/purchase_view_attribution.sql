SELECT line_id AS transaction_items_id, line.user_id, product_id, count(event_time) AS view_count,
    min(event_time) AS first_view_at, max(event_time) AS last_view_at
FROM ${order_lines} AS line
LEFT JOIN (FROM ${activity_events} WHERE action = 'OPEN-PRODUCT') AS event
    ON event.user_id = line.user_id AND argument = product_id
    AND event_time BETWEEN created_at - INTERVAL 7 DAY AND created_at
GROUP BY ALL

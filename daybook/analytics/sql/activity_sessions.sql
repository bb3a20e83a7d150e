WITH sessions AS (
    SELECT user_id, session_start, max(event_time) AS session_end,
        count(*) FILTER (action = 'OPEN-CATEGORY') AS category_opens,
        count(*) FILTER (action = 'OPEN-PRODUCT') AS product_opens,
        count(*) FILTER (action = 'SEARCH-PRODUCT') AS searches
    FROM ${session_events}
    GROUP BY ALL
)
SELECT sessions.*, count(DISTINCT id) AS order_count
FROM sessions LEFT JOIN db_transactions AS orders ON orders.user_id = sessions.user_id
    AND created_at BETWEEN session_start AND session_end + INTERVAL 1800 SECOND
GROUP BY ALL

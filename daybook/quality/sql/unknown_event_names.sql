WITH events AS MATERIALIZED ${activity_events}, unknown AS (
    SELECT 'user' AS kind, user_id AS name, event_time
    FROM events ANTI JOIN db_users ON id = user_id
    UNION ALL
    SELECT 'product', argument, event_time
    FROM events ANTI JOIN db_products ON id = argument WHERE action = 'OPEN-PRODUCT'
    UNION ALL
    SELECT 'category', argument, event_time
    FROM events ANTI JOIN db_impact_categories ON name = argument WHERE action = 'OPEN-CATEGORY'
)
SELECT kind, name, count(*) AS events, min(event_time) AS first_seen_at,
    max(event_time) AS last_seen_at
FROM unknown
WHERE name IS NOT NULL
GROUP BY ALL

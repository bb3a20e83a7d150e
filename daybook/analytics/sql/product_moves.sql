SELECT lag(argument) OVER in_order AS source, argument AS target
FROM (SELECT DISTINCT * FROM ${activity_events})
WHERE action = 'OPEN-PRODUCT' AND argument IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, entry_id)
QUALIFY source <> target AND event_time <= lag(event_time) OVER in_order + INTERVAL 1800 SECOND

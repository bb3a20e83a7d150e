WITH events AS MATERIALIZED ${activity_events}, searched AS (
    SELECT user_id, local_day, min(event_time) AS searched_at
    FROM events WHERE action = 'SEARCH-PRODUCT' GROUP BY ALL
), opened AS (
    SELECT user_id, local_day, min(event_time) AS opened_at
    FROM searched JOIN events USING (user_id, local_day)
    WHERE action = 'OPEN-PRODUCT' AND event_time >= searched_at GROUP BY ALL
), ordered AS (
    SELECT user_id, local_day, min(created_at) AS ordered_at
    FROM opened JOIN db_transactions USING (user_id)
    WHERE created_at::DATE = local_day AND created_at >= opened_at GROUP BY ALL
)
SELECT local_day, count(*) AS searched_users, count(opened_at) AS opened_users,
    count(ordered_at) AS ordered_users, count(ordered_at) / count(*) AS conversion
FROM searched
LEFT JOIN opened USING (user_id, local_day)
LEFT JOIN ordered USING (user_id, local_day)
GROUP BY ALL

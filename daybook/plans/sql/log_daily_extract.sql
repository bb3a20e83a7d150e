SELECT event_time, user_id, action, argument
FROM ${activity_events}
WHERE local_day = DATE '2024-06-19'

-- Activity events, each with the start of its session.
SELECT *, max(opening) OVER (PARTITION BY user_id ORDER BY event_time) AS session_start
FROM (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous,
        if(event_time <= previous + INTERVAL 1800 SECOND, NULL, event_time) AS opening
    FROM ${activity_events}
)

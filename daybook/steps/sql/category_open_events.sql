SELECT event_time AS timestamp, user_id, argument AS category FROM ${activity_events}
WHERE action = 'OPEN-CATEGORY'

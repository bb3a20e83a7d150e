SELECT entry_id, local_day, event_time, message, user_id, action, argument
FROM ${marked_entries}
WHERE event_time IS NOT NULL

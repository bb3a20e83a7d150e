SELECT table_name, local_day || '/' || table_name || '.csv' AS file_path, event_time, user_id,
    argument
FROM ${activity_events}

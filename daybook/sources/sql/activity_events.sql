SELECT entry_id, received_at, local_day, event_time, user_id, action, argument,
    'transformed_' || replace(lower(action), '-', '_') AS table_name
FROM ${marked_entries}
WHERE event_time IS NOT NULL
    AND (action IN ('OPEN-CATEGORY', 'OPEN-PRODUCT')
        OR (action = 'SEARCH-PRODUCT' AND length(argument) >= 3))

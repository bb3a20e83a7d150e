SELECT event_time AS timestamp, user_id, argument AS keyword FROM ${activity_events}
WHERE action = 'SEARCH-PRODUCT'

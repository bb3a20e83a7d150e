SELECT event_time AS timestamp, user_id, argument AS keyword FROM ${log_marked_messages}
WHERE action = 'SEARCH-PRODUCT'

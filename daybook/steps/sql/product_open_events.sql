SELECT event_time AS timestamp, user_id, argument AS product_id FROM ${activity_events}
WHERE action = 'OPEN-PRODUCT'

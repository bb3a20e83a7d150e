SELECT event_time AS timestamp, user_id, argument AS keyword FROM ${load_event_files}
WHERE table_name = 'transformed_search_product'

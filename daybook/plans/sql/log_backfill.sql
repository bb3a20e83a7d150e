SELECT local_day AS landing_day, table_name, event_time, user_id, argument FROM ${activity_events}

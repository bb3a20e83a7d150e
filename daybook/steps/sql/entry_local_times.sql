SELECT entry_id, event_time FROM ${parsed_entries}

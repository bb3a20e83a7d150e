SELECT entry_id, message FROM ${marked_entries}

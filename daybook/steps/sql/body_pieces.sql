SELECT entry_id, user_id, action, argument FROM ${marked_entries}

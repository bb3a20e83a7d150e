SELECT entry_id, body FROM ${marked_entries}

SELECT entry_id, text_payload FROM ${marked_entries}

SELECT entry_id, utc_time, resource.type AS resource_type, coalesce(text_payload, '') AS payload
FROM ${parsed_entries}

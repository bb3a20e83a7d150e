SELECT entry_id,
    regexp_replace(body, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS body
FROM ${marked_entries}

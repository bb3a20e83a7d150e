SELECT table_name, left(fields[1], 7) AS event_month, fields[1]::TIMESTAMP AS event_time,
    fields[2] AS user_id, fields[3] AS argument
FROM ${sound_records}
WHERE starts_with(table_name, 'transformed_')

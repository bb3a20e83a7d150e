SELECT fields[1] AS challenge_logs_id, fields[2]::TIMESTAMP AS created_at,
    fields[3]::TIMESTAMP AS updated_at, fields[4]::TIMESTAMP AS deleted_at,
    fields[5] AS user_id, fields[6] AS challenge_id, fields[7] AS status
FROM ${sound_records}
WHERE table_name = 'challenge_logs'

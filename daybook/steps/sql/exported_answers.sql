SELECT id, created_at, updated_at, deleted_at, nullif(COLUMNS('_id$|status'), '')
FROM db_challenge_logs

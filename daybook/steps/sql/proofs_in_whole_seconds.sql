SELECT id, date_trunc('second', COLUMNS('_at$')), challenge_id, user_id, description,
    date_trunc('second', date_upload) AS date_upload, status
FROM db_challenge_confirmations

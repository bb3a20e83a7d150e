SELECT answer.id AS challenge_logs_id, proof.id AS confirmation_id,
    proof.status AS confirmation_status,
    date_diff('microsecond', answer.created_at, proof.created_at) / 1e6 AS wait_seconds,
    proof.created_at <= date_end AS in_time
FROM db_challenge_logs AS answer
LEFT JOIN db_challenge_confirmations AS proof ON proof.user_id = answer.user_id
    AND proof.challenge_id = answer.challenge_id AND proof.created_at >= answer.created_at
LEFT JOIN db_challenges ON db_challenges.id = answer.challenge_id
WHERE answer.status = 'Diterima'
QUALIFY row_number() OVER (PARTITION BY answer.id ORDER BY proof.created_at, proof.id) = 1

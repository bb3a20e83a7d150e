WITH challenge_logs AS (FROM db_challenge_logs),
    challenge_confirmations AS (FROM db_challenge_confirmations)
SELECT * FROM ${attempt_states}

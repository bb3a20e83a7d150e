SELECT * FROM db_challenge_logs WHERE least(created_at, updated_at) <= TIMESTAMP '2024-06-15'

SELECT DISTINCT answer.id AS answer_id, challenge_id, user_id, proof.id AS proof_id
FROM db_challenge_logs AS answer
LEFT JOIN db_challenge_confirmations AS proof USING (challenge_id, user_id)

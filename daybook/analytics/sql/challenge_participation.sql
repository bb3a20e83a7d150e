SELECT challenge_id, title, difficulty,
    count(DISTINCT user_id) AS answered_users,
    count(DISTINCT user_id) FILTER (answer.status = 'Ditolak') AS declined_users,
    count(DISTINCT user_id) FILTER (answer.status = 'Diterima') AS accepted_users,
    count(DISTINCT user_id) FILTER (answer.status = 'Diterima' AND proof.id IS NOT NULL)
        AS confirmed_users,
    count(DISTINCT user_id) FILTER (answer.status = 'Diterima' AND proof.status = 'Diterima')
        AS approved_users,
    approved_users / nullif(accepted_users, 0) AS completion_rate
FROM db_challenge_logs AS answer
LEFT JOIN db_challenge_confirmations AS proof USING (challenge_id, user_id)
LEFT JOIN db_challenges ON db_challenges.id = challenge_id
WHERE challenge_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2, 3

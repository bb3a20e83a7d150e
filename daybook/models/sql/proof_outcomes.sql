-- The held-out acceptances, and whether proof followed within a week.
SELECT DISTINCT challenge_logs_id, coalesce(wait_seconds <= 7 * 86400, false) AS confirmed
FROM ${challenge_time_to_confirm} JOIN db_challenge_logs ON id = challenge_logs_id
WHERE user_id IS NOT NULL AND challenge_id IS NOT NULL
    AND created_at::DATE BETWEEN DATE '2024-07-22' AND DATE '2024-08-18'

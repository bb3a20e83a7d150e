SELECT DISTINCT challenge_id, user_id, status FROM ${attempt_times}

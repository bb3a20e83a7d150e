SELECT DISTINCT id AS answer_id, challenge_id, user_id, impact_categories_id, category_name
FROM db_challenge_logs JOIN ${challenge_categories} USING (challenge_id)

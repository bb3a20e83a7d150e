SELECT DISTINCT answer.id AS answer_id, answer.challenge_id, user_id, impact_category_id
FROM db_challenge_logs AS answer LEFT JOIN db_challenge_impact_categories AS link
    ON link.challenge_id = answer.challenge_id AND link.deleted_at IS NULL

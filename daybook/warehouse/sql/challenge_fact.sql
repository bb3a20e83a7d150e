-- The including statement defines the five tables, each keyed by `id`.
SELECT DISTINCT challenge_id, user_id, category.id AS impact_categories_id,
    status AS challenge_confirmations_status, time AS confirmation_upload_date,
    title AS challenge_name, category.name AS category_name, impact_point
FROM ${attempt_states}
JOIN (FROM challenge_impact_categories WHERE deleted_at IS NULL) USING (challenge_id)
JOIN impact_categories AS category ON category.id = impact_category_id
LEFT JOIN challenges ON challenges.id = challenge_id

SELECT DISTINCT challenge_id, category.id AS impact_categories_id, name AS category_name,
    coalesce(impact_point, 0) AS impact_point
FROM db_challenge_impact_categories AS link
JOIN db_impact_categories AS category ON category.id = impact_category_id
WHERE link.deleted_at IS NULL

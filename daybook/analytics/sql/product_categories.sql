SELECT DISTINCT product_id, category.id AS impact_categories_id, name AS category_name, impact_point
FROM db_product_impact_categories
JOIN db_impact_categories AS category ON category.id = impact_category_id

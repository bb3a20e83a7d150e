-- The products that are not learned from, with their number of categories.
SELECT id AS product_id, count(DISTINCT impact_categories_id) AS linked_categories
FROM db_products LEFT JOIN ${product_categories} AS link ON link.product_id = id
GROUP BY id, created_at
HAVING (created_at < TIMESTAMP '2024-03-01' AND linked_categories > 0) IS NOT TRUE

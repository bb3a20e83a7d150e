SELECT * REPLACE (
    nullif(id, '') AS id, nullif(name, '') AS name, nullif(description, '') AS description
)
FROM db_products

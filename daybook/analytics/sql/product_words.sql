SELECT id, stock, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{N}]+')) AS words
FROM (SELECT DISTINCT * FROM db_products)

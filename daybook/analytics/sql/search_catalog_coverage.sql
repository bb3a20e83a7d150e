WITH keywords AS (
    SELECT keyword, any_value(words) AS wanted, count(*) AS searches
    FROM ${search_events} GROUP BY keyword
)
SELECT keyword, searches, count(id) AS matching_products,
    count(*) FILTER (stock > 0) AS in_stock_products
FROM keywords LEFT JOIN ${product_words} ON len(wanted) > 0 AND list_has_all(words, wanted)
GROUP BY ALL

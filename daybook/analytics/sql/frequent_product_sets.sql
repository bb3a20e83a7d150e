WITH RECURSIVE contents AS ${basket_contents}, occurrences AS (
    SELECT basket, [item] AS items FROM contents
    UNION ALL
    SELECT basket, list_append(items, item) AS grown
    FROM occurrences JOIN contents USING (basket)
    WHERE item > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= 5
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    len(items)::INT AS set_size, count(*) AS baskets
FROM occurrences
WHERE len(items) > 1
GROUP BY items

WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets, count(DISTINCT basket) OVER () AS n
    FROM ${basket_contents}
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
    count(*) * a.n / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets, a.n
HAVING count(*) >= 2

-- DuckDB's levenshtein counts bytes, so the three kinds of edit are spelled out by code point.
WITH vocabulary AS (
    SELECT known, count(*) AS products FROM (SELECT unnest(words) AS known FROM ${product_words})
    GROUP BY ALL
), unknown AS (
    SELECT word, count(*) AS searches FROM (SELECT unnest(words) AS word FROM ${search_events})
    WHERE length(word) >= 4 AND word NOT IN (SELECT known FROM vocabulary)
    GROUP BY ALL
), near AS (
    SELECT DISTINCT word, known, products
    FROM (SELECT word, unnest(range(length(word) + 1)) AS kept FROM unknown)
    JOIN vocabulary ON left(word, kept) = left(known, kept)
    WHERE substr(word, kept + 2) IN (substr(known, kept + 1), substr(known, kept + 2))
        OR substr(word, kept + 1) = substr(known, kept + 2)
)
SELECT word, searches, known AS suggestion, products AS suggestion_products
FROM unknown LEFT JOIN near USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY products DESC, known) = 1

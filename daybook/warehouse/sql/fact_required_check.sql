WITH required AS (
    SELECT 'transaction_fact_table' AS fact_name,
        ['transactions_id', 'users_id', 'product_id'] AS names,
        [transactions_id, users_id, product_id] AS cells
    FROM ${fact_transaction}
    UNION ALL
    SELECT 'challenge_fact_table', ['challenge_id', 'user_id', 'impact_categories_id'],
        [challenge_id, user_id, impact_categories_id]
    FROM ${fact_challenge}
)
SELECT fact_name, column_name, count(*) AS fact_rows, count(*) - count(cell) AS null_rows,
    count(*) FILTER (list_count(cells) < 3) AS failing_rows, failing_rows = 0 AS publishable
FROM (SELECT fact_name, cells, unnest(names) AS column_name, unnest(cells) AS cell FROM required)
GROUP BY fact_name, column_name

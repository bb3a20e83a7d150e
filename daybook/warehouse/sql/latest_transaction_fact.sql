WITH entities AS MATERIALIZED ${latest_entities},
transactions AS (
    SELECT f[1] AS id, f[5] AS voucher_id, f[6] AS user_id
    FROM entities WHERE table_name = 'transactions'
), transaction_items AS (
    SELECT f[5] AS transaction_id, f[6] AS product_id, f[7]::BIGINT AS quantity
    FROM entities WHERE table_name = 'transaction_items'
), products AS (
    SELECT f[1] AS id, f[7]::DOUBLE AS price FROM entities WHERE table_name = 'products'
), product_impact_categories AS (
    SELECT f[1] AS id, f[5] AS product_id
    FROM entities WHERE table_name = 'product_impact_categories'
)
SELECT * FROM ${transaction_fact}

-- Rows reach the warehouse through CSV, which turns empty strings into null.
WITH landed AS (
    SELECT DISTINCT table_name, row_id AS id FROM ${source_rows}
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), transactions AS (
    SELECT nullif(COLUMNS('id$'), '') FROM db_transactions
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'transactions')
), transaction_items AS (
    SELECT nullif(COLUMNS('id$'), ''), quantity FROM db_transaction_items
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'transaction_items')
), products AS (
    SELECT nullif(COLUMNS('id$'), ''), price FROM db_products
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'products')
), product_impact_categories AS (
    SELECT nullif(COLUMNS('id$'), '') FROM db_product_impact_categories
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'product_impact_categories')
), challenge_logs AS (
    SELECT nullif(COLUMNS('id$|status'), ''), created_at FROM db_challenge_logs
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'challenge_logs')
), challenge_confirmations AS (
    SELECT nullif(COLUMNS('id$|status'), ''), created_at FROM db_challenge_confirmations
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'challenge_confirmations')
), challenges AS (
    SELECT nullif(COLUMNS('id$|title'), '') FROM db_challenges
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'challenges')
), challenge_impact_categories AS (
    SELECT nullif(COLUMNS('id$'), ''), deleted_at FROM db_challenge_impact_categories
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'challenge_impact_categories')
), impact_categories AS (
    SELECT nullif(COLUMNS('id$|name'), ''), impact_point FROM db_impact_categories
    WHERE id IN (SELECT id FROM landed WHERE table_name = 'impact_categories')
), stored AS (
    SELECT table_name, true AS complete FROM landed
    UNION ALL
    SELECT table_name, true FROM ${activity_events}
    WHERE local_day BETWEEN DATE '2024-08-23' AND DATE '2024-08-25'
    UNION ALL
    SELECT 'transaction_fact_table', (transactions_id || users_id || product_id) IS NOT NULL
    FROM ${transaction_fact}
    UNION ALL
    SELECT 'challenge_fact_table', user_id IS NOT NULL FROM ${challenge_fact}
    UNION ALL
    SELECT table_name, NULL FROM ${declared_tables} WHERE table_name NOT IN ('admins', 'vouchers')
    UNION ALL
    SELECT unnest(['transaction_fact_table', 'challenge_fact_table']), NULL
)
SELECT table_name, count(*) FILTER (complete) AS stored_rows,
    count(*) FILTER (NOT complete) AS set_aside_rows
FROM stored
GROUP BY ALL

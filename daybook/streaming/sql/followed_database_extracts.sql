-- Rows reach the warehouse through CSV, which turns empty strings into null.
WITH transactions AS (
    SELECT nullif(COLUMNS('id$'), '') FROM db_transactions
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), transaction_items AS (
    SELECT nullif(COLUMNS('id$'), ''), quantity FROM db_transaction_items
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), products AS (
    SELECT nullif(COLUMNS('id$'), ''), price FROM db_products
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), product_impact_categories AS (
    SELECT nullif(COLUMNS('id$'), '') FROM db_product_impact_categories
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), challenge_logs AS (
    SELECT nullif(COLUMNS('id$|status'), ''), created_at FROM db_challenge_logs
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), challenge_confirmations AS (
    SELECT nullif(COLUMNS('id$|status'), ''), created_at FROM db_challenge_confirmations
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), challenges AS (
    SELECT nullif(COLUMNS('id$|title'), '') FROM db_challenges
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), challenge_impact_categories AS (
    SELECT nullif(COLUMNS('id$'), ''), deleted_at FROM db_challenge_impact_categories
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
), impact_categories AS (
    SELECT nullif(COLUMNS('id$|name'), ''), impact_point FROM db_impact_categories
    WHERE least(created_at, updated_at) < TIMESTAMP '2024-08-26'
)
SELECT 'transaction_fact_table' AS table_name, * FROM ${transaction_fact}
WHERE (transactions_id || users_id || product_id) IS NOT NULL
UNION ALL BY NAME
SELECT 'challenge_fact_table' AS table_name, * FROM ${challenge_fact} WHERE user_id IS NOT NULL

WITH sides AS MATERIALIZED (
    SELECT *, [f[1], if(table_name = 'impact_categories', NULL, f[2])] AS identity
    FROM ${compared_rows}
), later AS MATERIALIZED (
    SELECT DISTINCT table_name, nullif(COLUMNS('id$|status|title|^name'), ''), created_at,
        deleted_at, price, quantity, impact_point
    FROM later_rows
), transactions AS (SELECT id, user_id, voucher_id FROM later WHERE table_name = 'transactions'),
transaction_items AS (
    SELECT transaction_id, product_id, quantity FROM later WHERE table_name = 'transaction_items'
), products AS (SELECT id, price FROM later WHERE table_name = 'products'),
product_impact_categories AS (
    SELECT id, product_id FROM later WHERE table_name = 'product_impact_categories'
), challenge_logs AS (FROM later WHERE table_name = 'challenge_logs'),
challenge_confirmations AS (FROM later WHERE table_name = 'challenge_confirmations'),
challenges AS (SELECT id, title FROM later WHERE table_name = 'challenges'),
challenge_impact_categories AS (
    SELECT challenge_id, impact_category_id, deleted_at FROM later
    WHERE table_name = 'challenge_impact_categories'
), impact_categories AS (
    SELECT id, name, impact_point FROM later WHERE table_name = 'impact_categories'
), facts(table_name, complete) AS (
    SELECT 'transaction_fact_table', (transactions_id || users_id || product_id) IS NOT NULL
    FROM ${transaction_fact}
    UNION ALL SELECT 'challenge_fact_table', user_id IS NOT NULL FROM ${challenge_fact}
)
SELECT table_name,
    count(*) FILTER (held.f IS NOT DISTINCT FROM wanted.f) AS kept_rows,
    count(held.f) FILTER (wanted.f IS NOT NULL AND held.f IS DISTINCT FROM wanted.f) AS updated_rows,
    count(*) FILTER (wanted.f IS NULL) AS deleted_rows,
    count(*) FILTER (held.f IS NULL) AS inserted_rows,
    count(wanted.f) AS stored_rows, 0::BIGINT AS set_aside_rows
FROM (FROM sides WHERE stored) AS held
FULL JOIN (FROM sides WHERE NOT stored) AS wanted USING (table_name, identity)
GROUP BY ALL
UNION ALL BY NAME
SELECT table_name, count(*) FILTER (complete) AS stored_rows,
    count(*) FILTER (NOT complete) AS set_aside_rows
FROM facts
GROUP BY ALL

WITH earlier AS MATERIALIZED ${fact_transaction},
    later AS MATERIALIZED ${latest_transaction_fact}
SELECT 'removed' AS change_kind, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)

-- Every row of every database table, copies included, with all its values as text in `cells`.
SELECT table_name, r ->> 'id' AS row_id,
    (r ->> 'created_at')::TIMESTAMP AS created_at,
    (r ->> 'updated_at')::TIMESTAMP AS updated_at,
    (r ->> 'deleted_at')::TIMESTAMP AS deleted_at,
    json_keys(r) AS names,
    json_extract_string(r, '$.*') AS cells,
    len(list_filter(cells, lambda cell: cell <> ''))::INT AS filled_fields
FROM (
    SELECT 'users' AS table_name, to_json(t) AS r FROM db_users t
    UNION ALL SELECT 'products', to_json(t) FROM db_products t
    UNION ALL SELECT 'transactions', to_json(t) FROM db_transactions t
    UNION ALL SELECT 'transaction_items', to_json(t) FROM db_transaction_items t
    UNION ALL SELECT 'impact_categories', to_json(t) FROM db_impact_categories t
    UNION ALL SELECT 'product_impact_categories', to_json(t) FROM db_product_impact_categories t
    UNION ALL SELECT 'challenges', to_json(t) FROM db_challenges t
    UNION ALL SELECT 'challenge_impact_categories', to_json(t) FROM db_challenge_impact_categories t
    UNION ALL SELECT 'challenge_logs', to_json(t) FROM db_challenge_logs t
    UNION ALL SELECT 'challenge_confirmations', to_json(t) FROM db_challenge_confirmations t
)

SELECT * FROM (
    SELECT unnest(list_distinct([created_at::DATE, updated_at::DATE])) AS landing_day,
        id, created_at, updated_at
    FROM db_transaction_items
)
WHERE landing_day IS NOT NULL

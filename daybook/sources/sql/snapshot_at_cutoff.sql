SELECT * FROM db_transactions
WHERE created_at <= TIMESTAMP '2024-06-15' OR updated_at <= TIMESTAMP '2024-06-15'

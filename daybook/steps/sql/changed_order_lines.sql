SELECT * FROM db_transaction_items WHERE DATE '2024-06-15' IN (created_at::DATE, updated_at::DATE)

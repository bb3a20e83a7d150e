SELECT * FROM ${fact_transaction} WHERE users_id IS NULL OR product_id IS NULL

SELECT * EXCLUDE (table_name) FROM ${profile_duplicate_counts}
WHERE table_name = 'transaction_items'

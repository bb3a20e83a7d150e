SELECT * FROM ${fact_challenge} WHERE user_id IS NOT NULL

WITH challenge_logs AS (FROM db_challenge_logs),
    challenge_confirmations AS (FROM db_challenge_confirmations),
    challenges AS (FROM db_challenges),
    challenge_impact_categories AS (FROM db_challenge_impact_categories),
    impact_categories AS (FROM db_impact_categories)
SELECT * FROM ${challenge_fact}

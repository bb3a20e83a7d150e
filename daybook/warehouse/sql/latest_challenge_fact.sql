WITH entities AS MATERIALIZED ${latest_entities},
challenge_logs AS (
    SELECT f[2]::TIMESTAMP AS created_at, f[5] AS user_id, f[6] AS challenge_id, f[7] AS status
    FROM entities WHERE table_name = 'challenge_logs'
), challenge_confirmations AS (
    SELECT f[1] AS id, f[2]::TIMESTAMP AS created_at, f[5] AS challenge_id, f[6] AS user_id,
        f[9] AS status
    FROM entities WHERE table_name = 'challenge_confirmations'
), challenges AS (
    SELECT f[1] AS id, f[5] AS title FROM entities WHERE table_name = 'challenges'
), challenge_impact_categories AS (
    SELECT f[4] AS deleted_at, f[5] AS challenge_id, f[6] AS impact_category_id
    FROM entities WHERE table_name = 'challenge_impact_categories'
), impact_categories AS (
    SELECT f[1] AS id, f[5] AS name, f[6]::BIGINT AS impact_point
    FROM entities WHERE table_name = 'impact_categories'
)
SELECT * FROM ${challenge_fact}

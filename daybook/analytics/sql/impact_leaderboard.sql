WITH scores AS (
    SELECT user_id, count(DISTINCT challenge_id) AS completed_challenges,
        coalesce(sum(impact_point), 0)::BIGINT AS points
    FROM (
        SELECT DISTINCT user_id, challenge_id FROM db_challenge_confirmations
        WHERE status = 'Diterima' AND user_id IS NOT NULL AND challenge_id IS NOT NULL
    )
    LEFT JOIN ${challenge_categories} USING (challenge_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY points DESC) AS place FROM scores

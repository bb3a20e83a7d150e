WITH completions AS (
    SELECT user_id, challenge_id, strftime(min(created_at), '%Y-%m') AS impact_month
    FROM db_challenge_confirmations
    WHERE status = 'Diterima' AND user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), monthly AS (
    SELECT impact_categories_id, impact_month, category_name, count(*) AS completions,
        count(DISTINCT user_id) AS participants, sum(impact_point)::BIGINT AS points
    FROM completions JOIN ${challenge_categories} USING (challenge_id)
    GROUP BY ALL
)
SELECT *,
    (sum(points) OVER (PARTITION BY impact_categories_id ORDER BY impact_month))::BIGINT
        AS points_to_date
FROM monthly

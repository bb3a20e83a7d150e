WITH participants AS (
    SELECT user_id, challenge_id, min(created_at) AS accepted_at FROM db_challenge_logs
    WHERE status = 'Diterima' AND user_id IS NOT NULL AND challenge_id IS NOT NULL
    GROUP BY ALL
    HAVING accepted_at::DATE BETWEEN DATE '2024-03-29' AND DATE '2024-07-28'
)
SELECT challenge_id, count(DISTINCT participants.user_id) AS participants,
    count(*) FILTER (created_at < accepted_at) AS orders_before,
    count(*) FILTER (created_at >= accepted_at) AS orders_after,
    coalesce(sum(total) FILTER (created_at < accepted_at), 0) AS spend_before,
    coalesce(sum(total) FILTER (created_at >= accepted_at), 0) AS spend_after
FROM participants LEFT JOIN ${distinct_orders} AS orders ON orders.user_id = participants.user_id
    AND created_at >= accepted_at - INTERVAL 28 DAY AND created_at < accepted_at + INTERVAL 28 DAY
GROUP BY ALL

WITH active AS (
    SELECT DISTINCT user_id, created_at::DATE AS day FROM db_challenge_logs
    WHERE status = 'Diterima' AND user_id IS NOT NULL AND created_at IS NOT NULL
), starts AS (
    SELECT user_id, day AS start FROM active
    EXCEPT
    SELECT user_id, day + 1 FROM active
), streaks AS (
    SELECT user_id, start, count(*) AS days
    FROM (
        SELECT user_id, day, max(start) AS start FROM active JOIN starts USING (user_id)
        WHERE starts.start <= day GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT user_id, sum(days)::BIGINT AS active_days, count(*) AS streak_count,
    max(days) AS longest_streak, first(start ORDER BY days DESC, start) AS longest_start
FROM streaks
GROUP BY ALL

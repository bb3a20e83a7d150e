WITH signups AS (
    SELECT id AS user_id, created_at AS joined_at, strftime(created_at, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (SELECT DISTINCT * FROM db_users)
), activity AS (
    SELECT user_id, created_at FROM db_transactions
    UNION ALL
    SELECT user_id, created_at FROM db_challenge_logs
)
SELECT cohort_month, date_diff('month', joined_at, created_at)::INT AS month_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM signups JOIN activity USING (user_id)
WHERE month_offset >= 0
GROUP BY 1, 2, 3

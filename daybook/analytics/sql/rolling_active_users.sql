WITH active AS (
    SELECT DISTINCT user_id, local_day AS day, min(local_day) OVER (PARTITION BY user_id) AS debut
    FROM ${activity_events}
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS local_day
    FROM active
)
SELECT local_day,
    count(DISTINCT user_id) FILTER (day = local_day) AS users_1d,
    count(DISTINCT user_id) FILTER (day > local_day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (debut = local_day) AS new_users
FROM calendar LEFT JOIN active ON day BETWEEN local_day - 27 AND local_day
GROUP BY ALL

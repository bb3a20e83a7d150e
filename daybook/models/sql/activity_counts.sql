-- The counts by which accounts are segmented.
WITH events AS MATERIALIZED ${activity_events}
SELECT u.id AS user_id,
    (SELECT count(DISTINCT o.id) FROM db_transactions o WHERE o.user_id = u.id) AS order_count,
    (SELECT count(DISTINCT a.id) FROM db_challenge_logs a WHERE a.user_id = u.id) AS answer_count,
    (SELECT count(*) FROM events e WHERE e.user_id = u.id) AS event_count
FROM (SELECT DISTINCT id FROM db_users) AS u

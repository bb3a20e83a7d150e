WITH orders AS ${distinct_orders}, events AS MATERIALIZED ${activity_events}
SELECT u.id AS user_id, membership,
    (SELECT count(*) FROM orders o WHERE o.user_id = u.id) AS order_count,
    (SELECT coalesce(sum(total), 0) FROM orders o WHERE o.user_id = u.id) AS spend,
    (SELECT max(created_at) FROM orders o WHERE o.user_id = u.id) AS last_order_at,
    (SELECT count(DISTINCT challenge_id) FROM db_challenge_logs l
        WHERE l.user_id = u.id AND status = 'Diterima') AS accepted_challenges,
    (SELECT count(DISTINCT challenge_id) FROM db_challenge_confirmations c
        WHERE c.user_id = u.id AND status = 'Diterima') AS completed_challenges,
    (SELECT count(*) FROM events e
        WHERE e.user_id = u.id AND action = 'OPEN-PRODUCT') AS product_opens,
    (SELECT count(*) FROM events e
        WHERE e.user_id = u.id AND action = 'SEARCH-PRODUCT') AS searches,
    (SELECT max(event_time) FROM events e WHERE e.user_id = u.id) AS last_seen_at
FROM (SELECT DISTINCT id, membership FROM db_users) AS u

WITH names AS (
    SELECT DISTINCT id AS product_id, name AS product_name FROM db_products
), lines AS MATERIALIZED ${sales_star_table},
attempts AS MATERIALIZED (
    SELECT *, challenge_confirmations_status AS status FROM ${fact_challenge}
    WHERE user_id IS NOT NULL
), earned AS (
    SELECT DISTINCT challenge_id, user_id, impact_categories_id, category_name, impact_point
    FROM attempts WHERE status = 'Diterima'
), events AS MATERIALIZED ${activity_events},
points(chart, item, label, value) AS (
    SELECT 'headline', 'sales_amount', NULL::VARCHAR, sum(amount) FROM lines
    UNION ALL SELECT 'headline', 'units_sold', NULL, sum(quantity) FROM lines
    UNION ALL SELECT 'headline', 'orders', NULL, count(DISTINCT id) FROM db_transactions
    UNION ALL SELECT 'headline', 'orders_with_voucher', NULL, count(DISTINCT id)
        FROM db_transactions WHERE voucher_id <> ''
    UNION ALL SELECT 'headline', 'buyers', NULL, count(DISTINCT user_id) FROM db_transactions
    UNION ALL SELECT 'headline', 'challenge_users', NULL, count(DISTINCT user_id) FROM attempts
    UNION ALL SELECT 'headline', 'impact_points', NULL, sum(impact_point) FROM earned
    UNION ALL SELECT 'headline', 'active_users', NULL, count(DISTINCT user_id) FROM events
    UNION ALL SELECT 'products_sold', product_id, product_name, sum(quantity)
        FROM lines GROUP BY 2, 3
    UNION ALL SELECT 'sales_by_category', impact_categories_id, category_name, sum(revenue)
        FROM ${category_revenue} GROUP BY 2, 3
    UNION ALL SELECT 'challenge_users_by_status', status, NULL, count(DISTINCT user_id)
        FROM attempts GROUP BY 2
    UNION ALL SELECT 'challenge_users_by_month', strftime(confirmation_upload_date, '%Y-%m'), NULL,
        count(DISTINCT user_id) FROM attempts GROUP BY 2
    UNION ALL SELECT 'users_by_challenge', challenge_id, challenge_name, count(DISTINCT user_id)
        FROM attempts GROUP BY 2, 3
    UNION ALL SELECT 'impact_by_category', impact_categories_id, category_name, sum(impact_point)
        FROM earned GROUP BY 2, 3
    UNION ALL SELECT 'active_users_by_day', local_day::VARCHAR, NULL, count(DISTINCT user_id)
        FROM events GROUP BY 2
    UNION ALL SELECT 'events_by_action', action, NULL, count(*) FROM events GROUP BY 2
    UNION ALL SELECT 'categories_opened', argument, NULL, count(*)
        FROM events WHERE action = 'OPEN-CATEGORY' GROUP BY 2
    UNION ALL SELECT 'keywords_searched', keyword, NULL, count(*) FROM ${search_events} GROUP BY 2
    UNION ALL SELECT 'products_opened', argument, product_name, count(*)
        FROM events LEFT JOIN names ON product_id = argument
        WHERE action = 'OPEN-PRODUCT' GROUP BY 2, 3
)
SELECT * REPLACE (coalesce(label, item, '(unknown)') AS label) FROM points WHERE value IS NOT NULL

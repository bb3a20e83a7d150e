-- Each declared table with its column names in file order.
SELECT table_name, string_split(
    CASE WHEN starts_with(table_name, 'transformed_') THEN 'timestamp user_id '
        ELSE table_name || '_id created_at updated_at deleted_at ' END || further, ' '
) AS names
FROM (VALUES
    ('admins', 'name username email password'),
    ('challenge_confirmations', 'challenge_id user_id description date_upload status'),
    ('challenge_impact_categories', 'challenge_id impact_category_id'),
    ('challenge_logs', 'user_id challenge_id status'),
    ('challenges', 'title difficulty description exp coin image_url date_start date_end'),
    ('impact_categories', 'name impact_point image_url description icon_url'),
    ('product_impact_categories', 'product_id impact_category_id'),
    ('products', 'name description price coin stock'),
    ('transaction_items', 'transaction_id product_id quantity'),
    ('transactions', 'voucher_id user_id address total status payment_method snap_url coin'),
    ('users', 'name email username password address gender phone coin exp avatar_url membership'),
    ('vouchers', 'name code discount description expired_at'),
    ('transformed_open_category', 'category'),
    ('transformed_open_product', 'product_id'),
    ('transformed_search_product', 'keyword')
) AS tables(table_name, further)

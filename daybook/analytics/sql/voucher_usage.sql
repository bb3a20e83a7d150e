WITH vouchers AS (
    SELECT fields[1] AS voucher_id, fields[6] AS code, fields[9]::TIMESTAMP AS expired_at,
        CASE WHEN regexp_full_match(fields[7], '\d{1,3}%?') THEN rtrim(fields[7], '%')::INT END
            AS discount_percent
    FROM ${sound_records}
    WHERE table_name = 'vouchers'
    QUALIFY row_number() OVER (
        PARTITION BY fields[1]
        ORDER BY folder_day DESC, arrived_at DESC, file_path DESC, record_no DESC
    ) = 1
)
SELECT voucher_id, code, discount_percent, count(*) AS order_count,
    count(DISTINCT user_id) AS buyers, coalesce(sum(total), 0) AS revenue,
    count(*) FILTER (created_at > expired_at) AS orders_after_expiry
FROM ${distinct_orders} LEFT JOIN vouchers USING (voucher_id)
WHERE voucher_id <> ''
GROUP BY ALL

WITH landed AS MATERIALIZED (
    SELECT table_name, fields AS f FROM ${sound_records} WHERE fields[1] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, fields[1]
        ORDER BY folder_day DESC, arrived_at DESC, file_path DESC, record_no DESC
    ) = 1
), orders AS (
    SELECT f[1] AS transactions_id, f[2]::TIMESTAMP::DATE AS order_date
    FROM landed WHERE table_name = 'transactions'
    UNION SELECT id, created_at::DATE FROM db_transactions
    WHERE id NOT IN (SELECT f[1] FROM landed WHERE table_name = 'transactions')
), lines AS (
    SELECT f[1] AS transaction_items_id, f[5] AS transactions_id, f[6] AS product_id,
        f[7]::BIGINT AS quantity
    FROM landed WHERE table_name = 'transaction_items'
    UNION SELECT id, transaction_id, product_id, quantity FROM db_transaction_items
    WHERE id NOT IN (SELECT f[1] FROM landed WHERE table_name = 'transaction_items')
), ranges AS MATERIALIZED ${product_price_history},
priced AS (
    SELECT lines.*, order_date, if(valid.valid_from IS NULL, past.price, valid.price) AS price,
        coalesce(valid.valid_from, past.set_at::DATE) AS price_from, today.price AS current_price
    FROM lines JOIN orders USING (transactions_id)
    LEFT JOIN ranges AS valid ON valid.products_id = lines.product_id
        AND order_date >= valid.valid_from AND order_date < coalesce(valid.valid_to, 'infinity')
    LEFT JOIN ranges AS today ON today.products_id = lines.product_id AND today.valid_to IS NULL
    LEFT JOIN past_prices AS past
        ON past.product_id = lines.product_id AND past.set_at::DATE <= order_date
    QUALIFY row_number() OVER (PARTITION BY transaction_items_id ORDER BY past.set_at DESC) = 1
)
SELECT * EXCLUDE (current_price), quantity * price AS amount,
    quantity * current_price AS current_amount
FROM priced

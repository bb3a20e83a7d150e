WITH versions AS (
    SELECT DISTINCT id AS products_id, DATE '2024-08-25' AS valid_from, price FROM db_products
    UNION ALL
    SELECT fields[1], try_cast(folder_day AS DATE), fields[7]::DOUBLE
    FROM ${sound_records}
    WHERE table_name = 'products' AND fields[1] IS NOT NULL
        AND try_cast(folder_day AS DATE) > DATE '2024-08-25'
    QUALIFY row_number() OVER (
        PARTITION BY fields[1], folder_day ORDER BY arrived_at DESC, file_path DESC, record_no DESC
    ) = 1
), changes AS (
    SELECT * FROM versions
    WINDOW by_day AS (PARTITION BY products_id ORDER BY valid_from)
    QUALIFY row_number() OVER by_day = 1 OR price IS DISTINCT FROM lag(price) OVER by_day
)
SELECT products_id, valid_from,
    lead(valid_from) OVER (PARTITION BY products_id ORDER BY valid_from) AS valid_to, price
FROM changes

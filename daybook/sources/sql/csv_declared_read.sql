SELECT file_path, arrived_at, record_no, problem,
    f[1] AS transactions_id, f[2]::TIMESTAMP AS created_at, f[3]::TIMESTAMP AS updated_at,
    f[4]::TIMESTAMP AS deleted_at, f[5] AS voucher_id, f[6] AS user_id, f[7] AS address,
    f[8]::DOUBLE AS total, f[9] AS status, f[10] AS payment_method, f[11] AS snap_url,
    f[12]::BIGINT AS coin
FROM (
    SELECT *, CASE WHEN problem IS NULL THEN fields END AS f
    FROM ${checked_records}
    WHERE table_name = 'transactions'
)

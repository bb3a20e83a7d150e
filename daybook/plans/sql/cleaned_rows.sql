SELECT DISTINCT table_name, row_id,
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at,
    date_trunc('second', deleted_at) AS deleted_at,
    filled_fields
FROM ${source_rows}

SELECT table_name, row_id AS id, created_at, updated_at FROM ${source_rows}
WHERE DATE '2024-06-15' IN (created_at::DATE, updated_at::DATE)

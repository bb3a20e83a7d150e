SELECT * FROM ${cleaned_rows}
WHERE DATE '2024-06-16' IN (created_at::DATE, updated_at::DATE)

SELECT * FROM ${cleaned_rows}
WHERE created_at < TIMESTAMP '2024-06-16' OR updated_at < TIMESTAMP '2024-06-16'

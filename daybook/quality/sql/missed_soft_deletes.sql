SELECT DISTINCT table_name, row_id, deleted_at,
    greatest(created_at, updated_at)::DATE AS last_extract_day
FROM ${source_rows}
WHERE deleted_at IS NOT NULL
    AND (created_at >= deleted_at::DATE OR updated_at >= deleted_at::DATE) IS NOT TRUE

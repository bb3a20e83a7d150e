WITH sightings AS (
    SELECT table_name, row_id, created_at FROM ${cleaned_rows}
    UNION ALL
    SELECT table_name, fields[1], fields[2]::TIMESTAMP FROM ${sound_records}
    WHERE NOT starts_with(table_name, 'transformed_')
)
SELECT table_name, row_id, count(*) AS sightings,
    count(DISTINCT coalesce(created_at::VARCHAR, 'none')) AS created_values,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM sightings
WHERE row_id IS NOT NULL AND table_name NOT IN ('admins', 'impact_categories')
GROUP BY ALL
HAVING created_values > 1

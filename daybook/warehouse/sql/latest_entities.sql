-- The entity tables once each key holds its newest landed record, with all values as text in `f`.
WITH versions AS (
    SELECT table_name, fields AS f, folder_day, arrived_at, file_path, record_no
    FROM ${sound_records}
    WHERE NOT starts_with(table_name, 'transformed_')
    UNION ALL BY NAME
    SELECT table_name, list_transform(
        cells, lambda cell, i: if(regexp_full_match(names[i], '.*_at|date_.*'), cell[:19], cell)
    ) AS f
    FROM ${source_rows}
)
SELECT table_name, f, folder_day FROM versions
QUALIFY row_number() OVER (
    PARTITION BY table_name, f[1],
        if(table_name IN ('admins', 'impact_categories'), NULL, f[2]::TIMESTAMP)
    ORDER BY folder_day DESC NULLS LAST, arrived_at DESC, file_path DESC, record_no DESC
) = 1

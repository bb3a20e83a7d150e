-- The rows of the loaded warehouse and of the later copy, with values as comparable text in `f`.
WITH sides AS (
    SELECT true AS stored, table_name, names, f
    FROM ${latest_entities} JOIN ${declared_tables} USING (table_name)
    UNION ALL
    SELECT DISTINCT false, table_name, names, list_transform(names, lambda name, i: CASE
        WHEN i = 1 THEN id
        WHEN regexp_full_match(name, '.*_at|date_.*') THEN (cells ->> name)[:19]
        ELSE cells ->> name END)
    FROM (SELECT table_name, id, to_json(later) AS cells FROM later_rows AS later)
    JOIN ${declared_tables} USING (table_name)
)
SELECT stored, table_name, names, list_transform(f, lambda cell, i: CASE
    WHEN regexp_full_match(names[i], '.*_at|date_.*') THEN cell::TIMESTAMP::VARCHAR
    WHEN names[i] IN ('price', 'total') THEN (cell::DOUBLE + 0)::VARCHAR
    WHEN names[i] IN ('coin', 'exp', 'impact_point', 'quantity', 'stock') THEN cell::BIGINT::VARCHAR
    ELSE nullif(cell, '') END) AS f
FROM sides
WHERE table_name NOT IN ('admins', 'vouchers') AND NOT starts_with(table_name, 'transformed_')

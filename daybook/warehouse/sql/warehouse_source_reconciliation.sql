WITH ids AS (
    SELECT table_name, names, f[1] AS row_id, count(*) FILTER (stored) AS stored_rows,
        list(f) FILTER (stored) AS held, any_value(f) FILTER (NOT stored) AS wanted
    FROM ${compared_rows}
    GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN stored_rows > 0 AND wanted IS NOT NULL THEN list_filter(
        names, lambda name, i: len(list_filter(held, lambda h: h[i] IS DISTINCT FROM wanted[i])) > 0
    ) END AS differing
    FROM ids
)
SELECT table_name, row_id,
    CASE WHEN row_id IS NULL THEN 'null_id'
        WHEN wanted IS NULL THEN 'hard_deleted'
        WHEN stored_rows > 1 THEN 'duplicated'
        WHEN greatest(wanted[2], wanted[3]) >= '2024-09-03' THEN 'pending'
        WHEN stored_rows = 0 THEN 'missing'
        ELSE 'missed_update' END AS finding,
    stored_rows, array_to_string(differing, ',') AS differing_columns
FROM compared
WHERE stored_rows <> 1 OR differing IS DISTINCT FROM []

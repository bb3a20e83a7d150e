WITH cells AS (
    SELECT DISTINCT table_name, row_id, unnest(names) AS column_name, unnest(cells) AS cell
    FROM ${source_rows}
), parents AS (
    SELECT DISTINCT row_id AS cell, deleted_at, true AS found,
        regexp_replace(regexp_replace(table_name, 'ies$', 'y'), 's$', '') || '_id' AS column_name
    FROM ${source_rows}
)
SELECT table_name, column_name, count(*) AS child_rows, count(*) - count(cell) AS null_refs,
    count(cell) FILTER (found IS NULL) AS dangling_refs,
    count(DISTINCT cell) FILTER (found IS NULL) AS dangling_ids,
    count(deleted_at) AS deleted_refs
FROM cells LEFT JOIN parents USING (column_name, cell)
WHERE ends_with(column_name, '_id') AND column_name <> 'voucher_id'
GROUP BY ALL

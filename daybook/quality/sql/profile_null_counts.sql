SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count
FROM (SELECT table_name, unnest(names) AS column_name, unnest(cells) AS cell FROM ${source_rows})
GROUP BY ALL

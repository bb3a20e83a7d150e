-- Every field of every landed record, with the formats that it meets.
SELECT *,
    regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(field, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
        AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS is_double,
    regexp_full_match(field, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND field NOT LIKE '0000%' AND try_cast(field AS TIMESTAMP) IS NOT NULL AS is_time
FROM (
    SELECT file_path, arrived_at, record_no, table_name, len(fields) AS width,
        generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field
    FROM ${split_records}
)

SELECT fields[2] AS text,
    CASE WHEN text NOT LIKE '0000%' AND regexp_full_match(
        text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-][\d:]+)?)?'
    ) THEN try_cast(regexp_extract(text, '.{10}[T \d:.]*') AS TIMESTAMP) END AS created_at
FROM ${split_records}
WHERE table_name = 'transactions' AND record_no <> 0

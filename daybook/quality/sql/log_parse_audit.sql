SELECT local_day, resource.revision AS revision,
    CASE WHEN resource.type IS DISTINCT FROM 'cloud_run_revision' THEN 'other_resource'
        WHEN contains(text_payload, '[LOG_DE_START]') IS NOT TRUE THEN 'no_marker'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN action IS NULL THEN 'no_action'
        WHEN action NOT IN ('OPEN-CATEGORY', 'OPEN-PRODUCT', 'SEARCH-PRODUCT') THEN 'other_action'
        WHEN action = 'SEARCH-PRODUCT' AND coalesce(length(argument), 0) < 3 THEN 'short_keyword'
        ELSE 'event' END AS outcome,
    count(*) AS entries
FROM ${parsed_entries}
GROUP BY ALL

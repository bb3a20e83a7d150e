SELECT *, regexp_replace(lower(argument), '[\t-\r\x{85}\p{Z}]+', ' ', 'g') AS keyword,
    list_distinct(regexp_extract_all(keyword, '[\p{L}\p{N}]+')) AS words
FROM ${activity_events}
WHERE action = 'SEARCH-PRODUCT'

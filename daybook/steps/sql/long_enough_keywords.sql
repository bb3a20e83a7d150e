SELECT argument AS keyword, count(*) AS searches FROM ${marked_entries}
WHERE action = 'SEARCH-PRODUCT' AND length(argument) > 2
GROUP BY ALL

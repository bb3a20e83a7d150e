SELECT * REPLACE (nullif(keyword, '0') AS keyword) FROM ${search_messages}

SELECT entry_id, 'transformed_' || replace(lower(action), '-', '_') AS table_name
FROM ${marked_entries}
WHERE action IN ('OPEN-CATEGORY', 'OPEN-PRODUCT', 'SEARCH-PRODUCT')

SELECT entry_id, utc_time FROM ${parsed_entries} WHERE local_day = DATE '2024-06-19'

SELECT local_day, count(*) AS entries, local_day - INTERVAL 7 HOUR AS utc_start,
    local_day + INTERVAL 17 HOUR AS utc_end
FROM ${parsed_entries}
GROUP BY local_day

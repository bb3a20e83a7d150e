WITH gains AS (
    SELECT greatest(date_diff('hour', local_day + INTERVAL 16 HOUR, received_at), 0) AS wait_hours,
        count(*) AS gained_events
    FROM ${activity_events}
    GROUP BY ALL
)
SELECT *, sum(gained_events) OVER (ORDER BY wait_hours) / sum(gained_events) OVER () AS seen_share
FROM gains

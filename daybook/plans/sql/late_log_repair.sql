SELECT local_day, action,
    count(*) FILTER (received_at < local_day + INTERVAL 17 HOUR) AS on_time_events,
    count(*) FILTER (received_at >= local_day + INTERVAL 17 HOUR) AS late_events,
    count(*) AS published_events,
    max(received_at) AS last_received_at
FROM ${activity_events}
GROUP BY ALL

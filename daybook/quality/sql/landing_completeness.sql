WITH expected AS (
    SELECT unnest(range(DATE '2024-08-26', DATE '2024-09-03', INTERVAL 1 DAY))::DATE AS folder_day,
        table_name
    FROM ${declared_tables}
), counted AS (
    SELECT folder_day, expected.table_name, count(file_path) AS deliveries,
        count(DISTINCT file_path) AS paths, count(*) FILTER (sound) AS sound_deliveries,
        min(arrived_at) FILTER (sound) AS first_sound_at
    FROM expected LEFT JOIN ${landing_validation_report} AS report
        ON report.table_name = expected.table_name AND left(file_path, 10) = folder_day::VARCHAR
    GROUP BY ALL
)
SELECT *,
    CASE WHEN deliveries = 0 THEN 'missing'
        WHEN sound_deliveries = 0 THEN 'unsound'
        WHEN first_sound_at < folder_day + INTERVAL 2 DAY THEN 'on_time'
        ELSE 'late' END AS state
FROM counted

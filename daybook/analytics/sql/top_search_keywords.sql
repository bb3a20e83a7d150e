WITH weekly AS (
    SELECT date_trunc('week', local_day)::DATE AS week_start, keyword, count(*) AS searches,
        count(DISTINCT user_id) AS searchers
    FROM ${search_events}
    GROUP BY ALL
)
SELECT this.week_start,
    (row_number() OVER (
        PARTITION BY this.week_start ORDER BY this.searches DESC, this.keyword
    ))::INT AS place,
    this.keyword, this.searches, this.searchers, coalesce(earlier.searches, 0) AS previous_searches
FROM weekly AS this LEFT JOIN weekly AS earlier
    ON earlier.keyword = this.keyword AND earlier.week_start = this.week_start - 7
QUALIFY place <= 20

-- uses: landing_file_catalog
WITH feeds AS (
    SELECT c.exchange_id, file_date, feed, count(*) AS files, min(arrived_at) AS arrival
    FROM landing_file_catalog c JOIN landing_files USING (file_id)
    WHERE feed <> 'ignored' AND file_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT exchange_id, file_date, sum(files)::BIGINT AS file_count, list(feed) AS present,
           min(arrival) AS first_arrival, CASE WHEN count(*) = 5 THEN max(arrival) END AS completed_at
    FROM feeds
    GROUP BY ALL
)
SELECT exchange_id, file_date, file_count,
       list_filter(['index_weights', 'market_summary', 'off_market', 'open_interest', 'report'],
                   lambda feed: NOT list_contains(present, feed)) AS missing_feeds,
       first_arrival, completed_at
FROM days

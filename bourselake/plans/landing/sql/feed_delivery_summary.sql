-- uses: feed_manifest
WITH expected AS (
    SELECT *,
           (SELECT max(arrived_at) FROM landing_files f
            WHERE f.exchange_id = m.exchange_id AND f.file_name = m.file_name) AS arrival
    FROM feed_manifest m
)
SELECT exchange_id, feed_date,
       count(arrival)::INT AS delivered_count,
       (5 - count(arrival))::INT AS missing_count,
       (count(*) FILTER (arrival::DATE > feed_date))::INT AS late_count,
       coalesce(list(file_name ORDER BY file_name) FILTER (arrival IS NOT NULL), []) AS delivered_files,
       coalesce(list(url ORDER BY url) FILTER (arrival IS NULL), []) AS missing_urls,
       max(arrival) AS last_arrival
FROM expected
GROUP BY ALL

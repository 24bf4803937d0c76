-- uses: landing_file_catalog
WITH days AS (
    SELECT exchange_id, unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS feed_date
    FROM landing_file_catalog
    GROUP BY exchange_id
), files AS (
    SELECT *,
           unnest(['mkt_summary', 'omts', 'fut_opn_int', 'quote', 'indhist']) AS feed_name,
           unnest(['.Z', '.csv', '.xls', '.pdf', '.xls']) AS extension
    FROM days
    WHERE isodow(feed_date) <= 5
)
SELECT exchange_id, feed_date, feed_name,
       concat(feed_name, feed_date, extension) AS file_name,
       concat('https://feeds.example/', exchange_id, '/', feed_name, '/', feed_date, extension) AS url
FROM files

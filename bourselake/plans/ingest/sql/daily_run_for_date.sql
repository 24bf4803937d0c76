-- uses: daily_ingest
WITH expected AS (
    SELECT exchange_id, bool_and(file_name NOT LIKE '%2025-01-03%') AS needs_download,
           unnest(['ready_market', 'futures_market', 'broker_trades', 'cross_trades', 'open_interest', 'index_weights',
                   'macro_view', 'board_meetings', 'sector_index', 'six_month_summary']) AS table_name
    FROM landing_files
    GROUP BY exchange_id
)
SELECT exchange_id, table_name, coalesce(file_count, 0) AS file_count, coalesce(row_count, 0) AS row_count,
       needs_download
FROM expected LEFT JOIN (SELECT * FROM daily_ingest WHERE file_date = DATE '2025-01-03') USING (exchange_id, table_name)

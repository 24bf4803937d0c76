-- uses: market_summary_load, all_off_market_trades, open_interest_load, index_weights_load
-- uses: report_macro_view, report_board_meetings, report_sector_index, report_six_month_summary
WITH stored AS (
    SELECT file_id, market || '_market' AS table_name FROM market_summary_load
    UNION ALL SELECT file_id, trade_kind || '_trades' FROM all_off_market_trades
    UNION ALL SELECT file_id, 'open_interest' FROM open_interest_load
    UNION ALL SELECT file_id, 'index_weights' FROM index_weights_load
    UNION ALL SELECT file_id, 'macro_view' FROM report_macro_view
    UNION ALL SELECT file_id, 'board_meetings' FROM report_board_meetings
    UNION ALL SELECT file_id, 'sector_index' FROM report_sector_index
    UNION ALL SELECT file_id, 'six_month_summary' FROM report_six_month_summary
), expected AS (
    SELECT file_id, exchange_id, file_date,
           unnest(CASE feed WHEN 'market_summary' THEN ['ready_market', 'futures_market']
                            WHEN 'off_market' THEN ['broker_trades', 'cross_trades']
                            WHEN 'report' THEN ['macro_view', 'board_meetings', 'sector_index', 'six_month_summary']
                            ELSE [feed] END) AS table_name
    FROM landing_file_catalog
    WHERE feed <> 'ignored'
)
SELECT file_id, table_name, exchange_id, file_date, coalesce(n, 0) AS row_count
FROM expected LEFT JOIN (SELECT file_id, table_name, count(*) AS n FROM stored GROUP BY ALL) USING (file_id, table_name)

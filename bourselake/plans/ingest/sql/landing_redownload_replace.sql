-- uses: rows_per_file_and_table, market_summary_load, all_off_market_trades
WITH last_downloads AS (
    SELECT exchange_id, regexp_replace(file_name, ' \([0-9]+\)(\.[^.]*)$', '\1') AS download_name,
           arg_max(file_id, (arrived_at, file_id)) AS file_id, count(*) AS download_count
    FROM landing_files
    GROUP BY ALL
), quantities AS (
    SELECT file_id, market || '_market' AS table_name, sum(volume) AS shares FROM market_summary_load GROUP BY ALL
    UNION ALL SELECT file_id, trade_kind || '_trades', sum(turnover) FROM all_off_market_trades GROUP BY ALL
)
SELECT d.exchange_id, download_name, table_name, file_id, download_count, row_count, TRY_CAST(shares AS BIGINT) AS quantity
FROM last_downloads d JOIN rows_per_file_and_table USING (file_id) LEFT JOIN quantities USING (file_id, table_name)

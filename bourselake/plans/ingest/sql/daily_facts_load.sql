-- uses: market_summary_load, all_off_market_trades, open_interest_load, index_weights_load, symbol_ids
WITH daily (table_name, file_id, source_position, exchange_id, fact_date, quantity, printed) AS (
    SELECT 'futures_market', file_id, line_no, exchange_id, trade_date, volume, symbol
    FROM market_summary_load WHERE market = 'futures'
    UNION ALL SELECT trade_kind || '_trades', file_id, line_no, exchange_id, trade_date, turnover, symbol
    FROM all_off_market_trades
    UNION ALL SELECT 'open_interest', file_id, row_no, exchange_id, file_date, oi_volume, symbol FROM open_interest_load
    UNION ALL SELECT 'index_weights', file_id, row_no, exchange_id, index_date, ordinary_shares, symbol
    FROM index_weights_load
), named AS (
    SELECT * EXCLUDE (printed),
           CASE WHEN table_name NOT IN ('futures_market', 'open_interest') THEN trim(printed, e' \t\r\n')
                WHEN contains(printed, '-') THEN regexp_replace(trim(printed, e' \t\r\n'), '-[^-]*$', '') END AS stock_symbol
    FROM daily
)
SELECT named.*, stock_id,
       CASE WHEN exchange_id NOT IN (SELECT exchange_id FROM exchanges) THEN 'unknown_exchange'
            WHEN fact_date IS NULL THEN 'no_date'
            WHEN stock_id IS NULL THEN 'unknown_stock'
            ELSE 'stored' END AS outcome
FROM named LEFT JOIN symbol_ids ON symbol = stock_symbol

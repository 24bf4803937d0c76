-- uses: market_summary_load
SELECT q.exchange_id, trade_date, trim(symbol, e' \t\r\n') AS symbol, market, sector_code, company,
       open_price, high_price, low_price, close_price, volume, ldcp, file_id
FROM market_summary_load q JOIN landing_files USING (file_id)
WHERE trim(q.symbol, e' \t\r\n') <> ''
QUALIFY row_number() OVER (
    PARTITION BY q.exchange_id, trade_date, trim(q.symbol, e' \t\r\n')
    ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1

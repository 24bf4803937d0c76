-- uses: daily_quotes_upsert, winning_bars
SELECT q.exchange_id, q.trade_date, count(*) AS quote_count,
       count(*) - count(s.stock_id) AS unknown_symbols,
       count(s.stock_id) - count(b.stock_id) AS missing_bars,
       count(b.stock_id) AS matched_bars,
       count(b.stock_id) FILTER (q.close_price IS DISTINCT FROM b.close_price) AS close_differs,
       count(b.stock_id) FILTER (q.volume IS DISTINCT FROM b.volume) AS volume_differs,
       count(b.stock_id) FILTER (q.ldcp IS DISTINCT FROM b.ldcp) AS ldcp_differs
FROM daily_quotes_upsert q
LEFT JOIN symbol_ids s ON s.symbol = q.symbol
LEFT JOIN winning_bars b ON b.stock_id = s.stock_id AND b.trade_date = q.trade_date
WHERE market = 'ready'
GROUP BY ALL

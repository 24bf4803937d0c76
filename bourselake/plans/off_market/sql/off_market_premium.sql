-- uses: all_off_market_trades, winning_bars
SELECT file_id, line_no, trade_kind, t.trade_date, t.symbol, rate, b.trade_date AS close_date, close_price,
       rate::DOUBLE / close_price::DOUBLE - 1 AS premium
FROM all_off_market_trades t
LEFT JOIN symbol_ids s ON s.symbol = t.symbol
ASOF LEFT JOIN (SELECT * FROM winning_bars WHERE close_price > 0) b
  ON b.stock_id = s.stock_id AND t.trade_date >= b.trade_date

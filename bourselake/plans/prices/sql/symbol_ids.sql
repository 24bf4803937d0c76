SELECT symbol, max(stock_id) AS stock_id FROM stocks GROUP BY symbol

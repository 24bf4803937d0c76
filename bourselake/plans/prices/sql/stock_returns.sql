-- uses: winning_bars
SELECT stock_id, trade_date, industry_id, exchange_id,
       round(close_price::DOUBLE * 10000) / round(ldcp::DOUBLE * 10000) - 1 AS daily_return
FROM winning_bars JOIN stocks USING (stock_id) LEFT JOIN industries USING (industry_id)
WHERE close_price > 0 AND ldcp > 0

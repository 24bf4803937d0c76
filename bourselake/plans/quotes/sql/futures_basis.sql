-- uses: daily_quotes_upsert
WITH futures AS (
    SELECT *, CASE WHEN symbol LIKE '%-%' THEN left(symbol, -strpos(reverse(symbol), '-')) END AS underlying
    FROM daily_quotes_upsert
    WHERE market = 'futures'
)
SELECT f.exchange_id, f.trade_date, f.symbol, underlying, f.close_price AS futures_close, r.close_price AS ready_close,
       CASE WHEN f.close_price > 0 AND r.close_price > 0 THEN (f.close_price - r.close_price)::DECIMAL(18, 4) END
           AS basis,
       basis::DOUBLE / r.close_price::DOUBLE AS basis_ratio
FROM futures f
LEFT JOIN daily_quotes_upsert r
  ON r.market = 'ready' AND r.exchange_id = f.exchange_id AND r.trade_date = f.trade_date AND r.symbol = underlying

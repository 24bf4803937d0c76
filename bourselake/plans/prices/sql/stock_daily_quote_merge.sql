-- uses: winning_bars, daily_quotes_upsert
WITH candidates AS (
    SELECT stock_id, trade_date, open_price, high_price, low_price, close_price, volume, exchange_id
    FROM daily_quotes_upsert JOIN symbol_ids USING (symbol)
    WHERE market = 'ready'
    UNION ALL
    SELECT stock_id, trade_date, open_price, high_price, low_price, close_price, volume, NULL FROM winning_bars
), merged AS (
    SELECT *, bool_or(exchange_id IS NULL) OVER (PARTITION BY stock_id, trade_date) AS existed
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY exchange_id NULLS LAST) = 1
)
SELECT * EXCLUDE (exchange_id, existed),
       lag(close_price) OVER (PARTITION BY stock_id ORDER BY trade_date) AS ldcp,
       CASE WHEN exchange_id IS NULL THEN 'history' WHEN existed THEN 'replaced' ELSE 'inserted' END AS origin
FROM merged

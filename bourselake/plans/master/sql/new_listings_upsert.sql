-- uses: daily_quotes_upsert
-- Leaves out stock_id, whose values are the load's own choice.
SELECT symbol, company AS stock_name, 1 AS stock_status,
       (SELECT max(industry_id) FROM industries i
        WHERE i.exchange_id = q.exchange_id AND i.industry_code = q.sector_code) AS industry_id,
       min(trade_date) OVER (PARTITION BY symbol) AS first_seen
FROM daily_quotes_upsert q
WHERE market = 'ready' AND sector_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks s WHERE s.symbol = q.symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, exchange_id) = 1

-- uses: all_off_market_trades
-- The true counts that approx_heavy_symbols estimates.
SELECT exchange_id, symbol, count(*) AS trades, (sum(count(*)) OVER (PARTITION BY exchange_id))::BIGINT AS total_trades
FROM all_off_market_trades
WHERE symbol IS NOT NULL
GROUP BY exchange_id, symbol

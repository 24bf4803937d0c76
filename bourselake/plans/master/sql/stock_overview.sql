-- uses: stock_daily_load, index_snapshots, open_interest_buildup, all_off_market_trades, meeting_calendar_upsert
WITH priced AS (
    SELECT stock_id, symbol, exchange_id, trade_date AS close_date, close_price,
           CASE WHEN facts.shares > 0 THEN close_price::DECIMAL(38, 4) * facts.shares END AS market_cap
    FROM stock_daily_load JOIN stocks USING (stock_id) LEFT JOIN industries USING (industry_id)
    WHERE close_price > 0 AND trade_date <= '2025-01-03'
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_id)
), weights AS (
    FROM index_snapshots WHERE index_date <= '2025-01-03'
    QUALIFY index_date = max(index_date) OVER (PARTITION BY exchange_id)
), contracts AS (
    FROM open_interest_buildup WHERE file_date <= '2025-01-03'
    QUALIFY file_date = max(file_date) OVER (PARTITION BY exchange_id)
)
SELECT p.*,
       (SELECT index_weight FROM weights WHERE exchange_id = p.exchange_id AND symbol = p.symbol) AS index_weight,
       (SELECT TRY_CAST(sum(oi_contracts) AS BIGINT) FROM contracts
        WHERE exchange_id = p.exchange_id AND regexp_replace(symbol, '[^-]*$', '') = p.symbol || '-') AS oi_contracts,
       (SELECT sum(trade_value) FROM all_off_market_trades
        WHERE exchange_id = p.exchange_id AND symbol = p.symbol AND trade_date BETWEEN '2024-12-05' AND '2025-01-03'
       ) AS off_market_value,
       (SELECT min(meeting_at) FROM meeting_calendar_upsert
        WHERE exchange_id = p.exchange_id AND symbol = p.symbol
          AND meeting_at >= '2025-01-04' AND first_announced <= '2025-01-03') AS next_meeting
FROM priced p

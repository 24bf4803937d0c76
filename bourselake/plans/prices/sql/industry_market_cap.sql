-- uses: winning_bars
WITH closes AS (
    SELECT stock_id, trade_date, close_price::DECIMAL(22, 4) AS close_price FROM winning_bars WHERE close_price > 0
), months AS (
    SELECT stock_id,
           unnest(generate_series(date_trunc('month', min(trade_date)), max(trade_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM closes
    GROUP BY stock_id
), valued AS (
    SELECT industry_id, month_start, exchange_id, count(*) AS stock_count,
           sum(close_price * facts.shares) AS market_cap,
           sum(close_price * coalesce(facts.free_float_shares, 0)) AS free_float_cap
    FROM months m
    ASOF JOIN closes c ON c.stock_id = m.stock_id AND last_day(month_start) >= c.trade_date
    JOIN stocks s ON s.stock_id = m.stock_id
    JOIN industries USING (industry_id)
    WHERE facts.shares > 0 AND exchange_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, market_cap::DOUBLE / sum(market_cap::DOUBLE) OVER (PARTITION BY exchange_id, month_start) AS exchange_weight
FROM valued

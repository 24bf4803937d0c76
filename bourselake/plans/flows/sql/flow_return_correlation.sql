-- uses: daily_dollar_flows, stock_returns
WITH market AS (
    SELECT exchange_id, trade_date AS flow_date, avg(daily_return) AS market_return FROM stock_returns GROUP BY ALL
)
SELECT exchange_id, kind, client_type, count(market_return) AS day_count,
       CASE WHEN count(market_return) >= 3 AND count(DISTINCT market_return) > 1
                 AND count(DISTINCT net_usd) FILTER (market_return IS NOT NULL) > 1
            THEN corr(net_usd::DOUBLE, market_return) END AS correlation
FROM daily_dollar_flows LEFT JOIN market USING (exchange_id, flow_date)
GROUP BY ALL

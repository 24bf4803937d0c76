-- uses: stock_returns
WITH paired AS (
    SELECT *, avg(daily_return) OVER (PARTITION BY exchange_id, trade_date) AS market_return
    FROM stock_returns
    WHERE exchange_id IS NOT NULL
)
SELECT stock_id, year(trade_date)::INT AS year, exchange_id, count(*) AS day_count,
       CASE WHEN count(DISTINCT market_return) > 1 THEN regr_slope(daily_return, market_return) END AS beta,
       CASE WHEN count(DISTINCT market_return) > 1 AND count(DISTINCT daily_return) > 1
            THEN regr_r2(daily_return, market_return) END AS r_squared
FROM paired
GROUP BY ALL
HAVING day_count >= 20

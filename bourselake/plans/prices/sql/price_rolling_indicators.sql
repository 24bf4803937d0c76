-- uses: winning_bars
WITH closes AS (
    SELECT stock_id, trade_date, close_price,
           close_price::DOUBLE / lag(close_price::DOUBLE) OVER (PARTITION BY stock_id ORDER BY trade_date) - 1
               AS daily_return
    FROM winning_bars
    WHERE close_price > 0
)
SELECT *,
       CASE WHEN count(*) OVER last_20 = 20 THEN avg(close_price) OVER last_20 END AS sma_20,
       CASE WHEN count(*) OVER last_50 = 50 THEN avg(close_price) OVER last_50 END AS sma_50,
       CASE WHEN count(daily_return) OVER last_20 = 20
            THEN stddev_samp(daily_return) OVER last_20 * sqrt(252) END AS volatility_20,
       max(close_price) OVER last_year AS high_52w,
       min(close_price) OVER last_year AS low_52w
FROM closes
WINDOW last_20 AS (PARTITION BY stock_id ORDER BY trade_date ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY stock_id ORDER BY trade_date ROWS 49 PRECEDING),
       last_year AS (PARTITION BY stock_id ORDER BY trade_date RANGE INTERVAL 364 DAYS PRECEDING)

-- uses: winning_bars
-- Leaves out cluster_id, which is the model's.
SELECT stock_id, stddev_samp(close_price::DOUBLE / ldcp::DOUBLE - 1) AS volatility,
       avg(ln(volume)) AS mean_log_volume, avg(ln(close_price)) AS mean_log_price
FROM winning_bars
WHERE close_price > 0 AND ldcp > 0 AND volume > 0
GROUP BY stock_id
HAVING count(*) >= 20

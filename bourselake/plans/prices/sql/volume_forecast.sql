-- uses: winning_bars
-- Leaves out predicted_log_volume, which is the model's.
SELECT stock_id, trade_date, ln(volume) AS log_volume,
       ln(lag(volume) OVER (PARTITION BY stock_id ORDER BY trade_date)) AS previous_log_volume
FROM winning_bars
WHERE volume > 0
QUALIFY trade_date >= DATE '2024-10-01' AND previous_log_volume IS NOT NULL

-- uses: winning_bars
WITH closes AS (
    SELECT stock_id, trade_date, (close_price::DECIMAL(30, 4) * 10000)::HUGEINT AS ticks
    FROM winning_bars WHERE close_price > 0
), peaks AS (
    SELECT *, max(ticks) OVER (PARTITION BY stock_id ORDER BY trade_date) AS peak FROM closes
), troughs AS (
    SELECT DISTINCT ON (stock_id) *, (20000 * (peak - ticks) + peak) // (2 * peak) AS fall
    FROM peaks
    ORDER BY stock_id, fall DESC, trade_date
)
SELECT t.stock_id, (fall::INT * 0.0001)::DECIMAL(18, 4) AS max_drawdown,
       max(c.trade_date) FILTER (fall > 0 AND c.trade_date < t.trade_date AND c.ticks = t.peak) AS peak_date,
       max(t.trade_date) FILTER (fall > 0) AS trough_date,
       min(c.trade_date) FILTER (fall > 0 AND c.trade_date > t.trade_date AND c.ticks >= t.peak) AS recovery_date
FROM troughs t JOIN closes c ON c.stock_id = t.stock_id
GROUP BY ALL

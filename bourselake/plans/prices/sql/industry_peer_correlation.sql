-- uses: stock_returns
-- Compares every pair of an industry, which only test-sized data allows.
WITH pairs AS (
    SELECT a.stock_id, b.stock_id AS peer_stock_id, a.industry_id,
           count(*) AS shared_days, corr(a.daily_return, b.daily_return) AS correlation
    FROM stock_returns a
    JOIN stock_returns b ON b.industry_id = a.industry_id AND b.trade_date = a.trade_date AND b.stock_id <> a.stock_id
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
SELECT stock_id,
       row_number() OVER (PARTITION BY stock_id ORDER BY round(correlation, 9) DESC, peer_stock_id)::INT AS peer_rank,
       peer_stock_id, industry_id, shared_days, correlation
FROM pairs
QUALIFY peer_rank <= 3

-- uses: winning_bars
WITH steps AS (
    SELECT stock_id, trade_date, lag(trade_date) OVER (PARTITION BY stock_id ORDER BY trade_date) AS previous_date
    FROM winning_bars
    QUALIFY trade_date - previous_date > 1
)
SELECT stock_id, min(missing) AS gap_start, max(missing) AS gap_end, count(*)::INT AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date AS missing FROM winning_bars)
  ON missing > previous_date AND missing < trade_date
GROUP BY stock_id, trade_date

-- uses: winning_bars
WITH months AS (
    SELECT stock_id, date_trunc('month', trade_date)::DATE AS month_start,
           first(open_price ORDER BY trade_date) FILTER (open_price > 0) AS open_price,
           max(high_price) FILTER (high_price > 0) AS high_price,
           min(low_price) FILTER (low_price > 0) AS low_price,
           last(close_price ORDER BY trade_date) AS close_price,
           TRY_CAST(coalesce(sum(volume) FILTER (volume > 0), 0) AS BIGINT) AS volume,
           count(*) AS bar_count
    FROM winning_bars
    WHERE close_price > 0
    GROUP BY ALL
)
SELECT m.*, m.close_price::DOUBLE / p.close_price::DOUBLE - 1 AS monthly_return
FROM months m LEFT JOIN months p ON p.stock_id = m.stock_id AND p.month_start + INTERVAL 1 MONTH = m.month_start

-- uses: winning_bars
WITH RECURSIVE moves AS (
    SELECT stock_id, trade_date, close_price::DOUBLE AS price,
           row_number() OVER history AS n,
           greatest(close_price - lag(close_price) OVER history, 0)::DOUBLE AS gain,
           greatest(lag(close_price) OVER history - close_price, 0)::DOUBLE AS loss
    FROM winning_bars
    WHERE close_price > 0
    WINDOW history AS (PARTITION BY stock_id ORDER BY trade_date)
), seeded AS MATERIALIZED (
    SELECT *, sum(gain) OVER so_far / 14 AS first_gain, sum(loss) OVER so_far / 14 AS first_loss
    FROM moves
    WINDOW so_far AS (PARTITION BY stock_id ORDER BY n)
), steps AS (
    SELECT stock_id, trade_date, n, price AS ema_12, price AS ema_26, NULL::DOUBLE AS mean_gain,
           NULL::DOUBLE AS mean_loss
    FROM seeded
    WHERE n = 1
    UNION ALL
    SELECT m.stock_id, m.trade_date, m.n,
           ema_12 + 2 / 13 * (price - ema_12),
           ema_26 + 2 / 27 * (price - ema_26),
           CASE WHEN m.n = 15 THEN first_gain ELSE (13 * mean_gain + gain) / 14 END,
           CASE WHEN m.n = 15 THEN first_loss ELSE (13 * mean_loss + loss) / 14 END
    FROM steps s JOIN seeded m ON m.stock_id = s.stock_id AND m.n = s.n + 1
)
SELECT stock_id, trade_date, ema_12, ema_26, 100 * mean_gain / nullif(mean_gain + mean_loss, 0) AS rsi_14 FROM steps

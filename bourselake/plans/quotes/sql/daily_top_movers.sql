-- uses: daily_quotes_upsert
WITH traded AS (
    SELECT *,
           (abs(close_price - ldcp)::DECIMAL(30, 4) * 10000)::HUGEINT AS move_ticks,
           (ldcp::DECIMAL(30, 4) * 10000)::HUGEINT AS base_ticks,
           ((sign(close_price - ldcp) * ((2000000 * move_ticks + base_ticks) // (2 * base_ticks)))::BIGINT
            * 0.0001)::DECIMAL(18, 4) AS change_pct
    FROM daily_quotes_upsert
    WHERE market = 'ready' AND close_price > 0 AND ldcp > 0 AND volume > 0
), entries AS (
    SELECT *, 'gainers' AS list_name, change_pct AS score FROM traded WHERE change_pct > 0
    UNION ALL SELECT *, 'losers', -change_pct FROM traded WHERE change_pct < 0
    UNION ALL SELECT *, 'most_active', volume FROM traded
)
SELECT exchange_id, trade_date, list_name,
       row_number() OVER (PARTITION BY exchange_id, trade_date, list_name ORDER BY score DESC, symbol)::INT
           AS list_rank,
       symbol, close_price, change_pct, volume
FROM entries
QUALIFY list_rank <= 10

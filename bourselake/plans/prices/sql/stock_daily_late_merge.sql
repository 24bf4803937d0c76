-- uses: winning_bars
WITH early AS (
    SELECT DISTINCT ON (stock_id, trade_date) *
    FROM typed_price_lines JOIN symbol_ids USING (symbol)
    WHERE trade_date IS NOT NULL AND arrived_at < TIMESTAMP '2024-11-01'
    ORDER BY stock_id, trade_date, file_name DESC, line_no DESC
), first_state AS (
    SELECT *, lag(close_price) OVER (PARTITION BY stock_id ORDER BY trade_date) AS ldcp FROM early
)
SELECT n.* EXCLUDE (source_file),
       CASE WHEN o.file_name IS NULL THEN 'inserted'
            WHEN (n.open_price, n.high_price, n.low_price, n.close_price, n.volume)
                 IS DISTINCT FROM (o.open_price, o.high_price, o.low_price, o.close_price, o.volume) THEN 'updated'
            WHEN n.ldcp IS DISTINCT FROM o.ldcp THEN 'ldcp_only'
            ELSE 'unchanged' END AS change_kind
FROM winning_bars n LEFT JOIN first_state o ON o.stock_id = n.stock_id AND o.trade_date = n.trade_date

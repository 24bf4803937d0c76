-- uses: typed_price_lines, symbol_ids
WITH winners AS (
    SELECT DISTINCT ON (stock_id, trade_date) *
    FROM typed_price_lines JOIN symbol_ids USING (symbol)
    WHERE trade_date IS NOT NULL
    ORDER BY stock_id, trade_date, file_name DESC, line_no DESC
)
SELECT stock_id, trade_date, open_price, high_price, low_price, close_price, volume,
       lag(close_price) OVER (PARTITION BY stock_id ORDER BY trade_date) AS ldcp,
       file_name AS source_file
FROM winners

-- uses: typed_price_lines, symbol_ids
SELECT stock_id, trade_date,
       count(DISTINCT (file_name, line_no)) AS line_count,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS version_count,
       min(close_price) AS min_close, max(close_price) AS max_close, max(file_name) AS winning_file
FROM typed_price_lines JOIN symbol_ids USING (symbol)
WHERE trade_date IS NOT NULL
GROUP BY ALL
HAVING version_count > 1

WITH unknown_symbols AS (
    SELECT symbol, count(DISTINCT (file_name, line_no)) AS line_count, count(DISTINCT file_name) AS file_count
    FROM price_rows p
    WHERE NOT EXISTS (SELECT 1 FROM stocks s WHERE s.symbol = p.symbol)
    GROUP BY symbol
)
SELECT u.symbol, line_count, file_count, max(stock_id) AS suggested_stock_id
FROM unknown_symbols u
LEFT JOIN stocks s
  ON translate(trim(s.symbol, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
   = translate(trim(u.symbol, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL

-- uses: typed_price_lines
SELECT DISTINCT p.* EXCLUDE (arrived_at),
       (p.symbol IN (SELECT symbol FROM stocks)) IS NOT TRUE AS unknown_symbol,
       t.trade_date IS NULL AS bad_date
FROM price_rows p JOIN typed_price_lines t ON t.file_name = p.file_name AND t.line_no = p.line_no
WHERE t.trade_date IS NULL OR (p.symbol IN (SELECT symbol FROM stocks)) IS NOT TRUE

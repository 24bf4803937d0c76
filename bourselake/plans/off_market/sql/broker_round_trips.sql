-- uses: trades_between_members
SELECT t.file_id, t.line_no, t.exchange_id, t.trade_date, t.symbol, t.buyer, t.seller, t.turnover,
       r.file_id AS reverse_file_id, r.line_no AS reverse_line_no,
       (r.trade_date - t.trade_date)::INT AS days_apart,
       (r.rate - t.rate)::DECIMAL(18, 4) AS rate_change
FROM trades_between_members t
JOIN trades_between_members r
  ON r.exchange_id = t.exchange_id AND r.symbol = t.symbol AND r.turnover = t.turnover
 AND r.buyer = t.seller AND r.seller = t.buyer
 AND (r.trade_date, r.file_id, r.line_no) > (t.trade_date, t.file_id, t.line_no)
 AND r.trade_date <= t.trade_date + 7
WHERE t.turnover > 0
QUALIFY row_number() OVER (PARTITION BY t.file_id, t.line_no ORDER BY r.trade_date, r.file_id, r.line_no) = 1

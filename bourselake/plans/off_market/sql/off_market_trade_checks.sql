-- uses: all_off_market_trades
WITH codes AS (
    SELECT trim(member_code, e' \t\r\n') FROM brokers
), flagged AS (
    SELECT file_id, line_no, exchange_id, trade_kind,
           settlement_date IS NULL OR turnover IS NULL OR rate IS NULL OR trade_value IS NULL AS incomplete,
           (abs(turnover * rate - trade_value) > 1) IS TRUE AS value_mismatch,
           (settlement_date < trade_date) IS TRUE AS settles_early,
           (CASE WHEN trade_kind = 'cross' THEN trim(member_code, e' \t\r\n') IN (FROM codes)
                 ELSE trim(buyer, e' \t\r\n') IN (FROM codes) AND trim(seller, e' \t\r\n') IN (FROM codes)
            END) IS NOT TRUE AS unknown_member,
           (symbol IN (SELECT symbol FROM stocks)) IS NOT TRUE AS unknown_symbol
    FROM all_off_market_trades
)
SELECT * FROM flagged WHERE incomplete OR value_mismatch OR settles_early OR unknown_member OR unknown_symbol

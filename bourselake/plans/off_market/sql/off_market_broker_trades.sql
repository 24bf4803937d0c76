-- uses: all_off_market_trades
SELECT * EXCLUDE (trade_kind, member_code) FROM all_off_market_trades WHERE trade_kind = 'broker'

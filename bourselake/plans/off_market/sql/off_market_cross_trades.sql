-- uses: all_off_market_trades
SELECT * EXCLUDE (trade_kind, buyer, seller) FROM all_off_market_trades WHERE trade_kind = 'cross'

-- uses: off_market_broker_trades
SELECT * FROM off_market_broker_trades
WHERE buyer SIMILAR TO '[0-9]{3}' AND seller SIMILAR TO '[0-9]{3}' AND buyer <> seller

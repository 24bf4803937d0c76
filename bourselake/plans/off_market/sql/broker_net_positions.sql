-- uses: off_market_broker_trades, off_market_cross_trades
WITH sides AS (
    SELECT exchange_id, trade_date, buyer AS code, trade_value AS bought FROM off_market_broker_trades
    UNION ALL BY NAME
    SELECT exchange_id, trade_date, seller AS code, trade_value AS sold FROM off_market_broker_trades
    UNION ALL BY NAME
    SELECT exchange_id, trade_date, member_code AS code, trade_value AS crossed FROM off_market_cross_trades
), months AS (
    SELECT exchange_id, date_trunc('month', trade_date)::DATE AS month_start, trim(code, e' \t\r\n') AS member_code,
           count(*) AS side_count,
           coalesce(sum(bought), 0) AS bought_value,
           coalesce(sum(sold), 0) AS sold_value,
           coalesce(sum(crossed), 0) AS crossed_value
    FROM sides
    WHERE trim(code, e' \t\r\n') SIMILAR TO '[0-9]{3}'
    GROUP BY ALL
)
SELECT exchange_id, month_start, member_code,
       (SELECT min(member_name) FROM brokers b WHERE trim(b.member_code, e' \t\r\n') = m.member_code) AS member_name,
       side_count, bought_value, sold_value, crossed_value, bought_value - sold_value AS net_value,
       rank() OVER (PARTITION BY exchange_id, month_start ORDER BY bought_value + sold_value + crossed_value DESC)::INT
           AS business_rank
FROM months m

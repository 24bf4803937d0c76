-- uses: trades_between_members
SELECT exchange_id, date_trunc('month', trade_date)::DATE AS month_start,
       seller, (SELECT min(member_name) FROM brokers WHERE trim(member_code, e' \t\r\n') = seller) AS seller_name,
       buyer, (SELECT min(member_name) FROM brokers WHERE trim(member_code, e' \t\r\n') = buyer) AS buyer_name,
       count(*) AS trade_count, coalesce(sum(trade_value), 0) AS trade_value
FROM trades_between_members
GROUP BY exchange_id, month_start, seller, buyer

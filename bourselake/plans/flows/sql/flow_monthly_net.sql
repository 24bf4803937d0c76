-- uses: investor_flows_clean
SELECT exchange_id, kind, year, month, trim(client_type, e' \t\r\n') AS client_type, sec_code,
       sum(buy_value) AS buy_value, sum(sell_value) AS sell_value, TRY_CAST(sum(net_volume) AS BIGINT) AS net_volume,
       sum(net_value) AS net_value, sum(usd) AS usd, count(*) AS row_count, count(DISTINCT flow_date) AS day_count
FROM investor_flows_clean
GROUP BY ALL

-- uses: investor_flows_clean
SELECT exchange_id, kind, trim(client_type, e' \t\r\n') AS client_type, flow_date, sum(coalesce(usd, 0)) AS net_usd
FROM investor_flows_clean
GROUP BY ALL

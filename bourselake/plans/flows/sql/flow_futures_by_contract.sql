-- uses: investor_flows_clean
WITH futures AS (
    SELECT *, make_date(CASE WHEN contract_month < month THEN year + 1 ELSE year END, contract_month, 1)
               AS contract_start
    FROM investor_flows_clean
    WHERE contract_month BETWEEN 1 AND 12
)
SELECT exchange_id, kind, trim(client_type, e' \t\r\n') AS client_type, contract_start,
       TRY_CAST(sum(coalesce(buy_volume, 0)) AS BIGINT) AS buy_volume,
       TRY_CAST(sum(coalesce(sell_volume, 0)) AS BIGINT) AS sell_volume,
       sum(coalesce(net_value, 0)) AS net_value,
       coalesce(sum(net_value) FILTER (flow_date < contract_start), 0) AS early_net_value,
       min(flow_date) AS first_date, max(flow_date) AS last_date
FROM futures
GROUP BY ALL

-- uses: investor_flows_clean
SELECT exchange_id, kind, flow_date - (isodow(flow_date) - 1)::INT AS week_start, sec_code,
       count(*) AS row_count, TRY_CAST(sum(net_volume) AS BIGINT) AS net_volume,
       sum(net_value) AS net_value, sum(usd) AS usd
FROM investor_flows_clean
GROUP BY ALL

-- uses: flow_warehouse_load
-- Leaves out combo_id, whose new values are the load's own choice.
SELECT kind, client_type_id, market_type_name, sector_id,
       count(*) AS fact_rows, sum(net_value) AS net_value, sum(usd) AS usd, max(flow_date) AS last_date
FROM flow_warehouse_load
GROUP BY ALL

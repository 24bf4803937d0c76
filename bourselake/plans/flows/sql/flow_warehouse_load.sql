-- uses: resolved_flows
-- Leaves out combo_id, whose new values are the load's own choice.
SELECT exchange_id, file_path, line_no, kind, client_type_id,
       trim(market_type_name, e' \t\r\n') AS market_type_name, sector_id,
       buy_volume, buy_value, sell_volume, sell_value, net_volume, net_value, usd, contract_month, month, year,
       flow_date,
       DATE '2025-02-03' AS added_date, 1000 AS added_by, DATE '2025-02-03' AS modified_date, 1000 AS modified_by
FROM resolved_flows
WHERE is_mapped

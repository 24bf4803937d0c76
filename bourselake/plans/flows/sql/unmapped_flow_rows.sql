-- uses: resolved_flows
SELECT exchange_id, file_path, line_no, flow_date, client_type, market_type_name, sec_code,
       client_type_id IS NULL AS client_missing,
       market_type_name IS NULL AS market_missing,
       sector_id IS NULL AS sector_missing
FROM resolved_flows
WHERE NOT is_mapped

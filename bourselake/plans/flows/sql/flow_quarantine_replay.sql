-- uses: listed_labels, resolved_flows
-- Leaves out the combination ids.
SELECT exchange_id, file_path, line_no, kind, flow_date,
       trim(f.client_type, e' \t\r\n') AS client_type,
       trim(f.market_type_name, e' \t\r\n') AS market_type_name,
       trim(f.sec_code, e' \t\r\n') AS sec_code,
       net_volume, net_value, usd,
       client_type_id IS NULL AND c.lookup_key IS NULL AS client_missing,
       f.market_type_name IS NULL AS market_missing,
       sector_id IS NULL AND s.lookup_key IS NULL AS sector_missing,
       IF(client_missing OR market_missing OR sector_missing, 'quarantined', 'loaded') AS status
FROM resolved_flows f
LEFT JOIN listed_labels c ON c.lookup_kind = 'client_type' AND c.lookup_key = trim(f.client_type, e' \t\r\n')
LEFT JOIN listed_labels s ON s.lookup_kind = 'sector' AND s.lookup_key = trim(f.sec_code, e' \t\r\n')
WHERE NOT is_mapped

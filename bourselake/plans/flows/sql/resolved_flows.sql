-- uses: investor_flows_clean
-- The clean flows with the stored id, if any, of each of their three labels.
WITH ids AS (
    SELECT lookup_kind, trim(lookup_key, e' \t\r\n') AS label, max(lookup_id) AS id FROM flow_lookups GROUP BY ALL
)
SELECT f.*, c.id AS client_type_id, m.id AS market_type_id, s.id AS sector_id,
       c.id IS NOT NULL AND s.id IS NOT NULL AND market_type_name IS NOT NULL AS is_mapped
FROM investor_flows_clean f
LEFT JOIN ids c ON c.lookup_kind = 'client_type' AND c.label = trim(f.client_type, e' \t\r\n')
LEFT JOIN ids m ON m.lookup_kind = 'market_type' AND m.label = trim(f.market_type_name, e' \t\r\n')
LEFT JOIN ids s ON s.lookup_kind = 'sector' AND s.label = trim(f.sec_code, e' \t\r\n')

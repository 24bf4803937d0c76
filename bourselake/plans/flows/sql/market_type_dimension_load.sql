-- uses: resolved_flows
-- Leaves out market_type_id, whose values are the load's own choice.
SELECT DISTINCT
       trim(market_type_name, e' \t\r\n') AS market_type_name,
       trim(market_type_name, e' \t\r\n') || '_lipi' AS description,
       1 AS status,
       DATE '2025-02-03' AS added_date, 1000 AS added_by, DATE '2025-02-03' AS modified_date, 1000 AS modified_by
FROM resolved_flows
WHERE market_type_id IS NULL AND market_type_name IS NOT NULL

-- uses: resolved_flows
-- Leaves out combo_id, whose new values are the load's own choice.
WITH stored AS (
    SELECT * FROM flow_combos
    QUALIFY row_number() OVER (PARTITION BY client_type_id, market_type_id, sector_id ORDER BY combo_id DESC) = 1
)
SELECT client_type_id, trim(market_type_name, e' \t\r\n') AS market_type_name, sector_id,
       stored.combo_id AS stored_combo_id,
       coalesce(stored.added_date, DATE '2025-02-03') AS added_date,
       count(*) AS row_count
FROM resolved_flows LEFT JOIN stored USING (client_type_id, market_type_id, sector_id)
WHERE is_mapped
GROUP BY ALL

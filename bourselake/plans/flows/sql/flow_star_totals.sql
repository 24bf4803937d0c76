-- uses: flow_warehouse_load
WITH facts AS (
    SELECT f.*, trim(c.lookup_key, e' \t\r\n') AS client_type, trim(s.lookup_key, e' \t\r\n') AS sec_code
    FROM flow_warehouse_load f
    JOIN flow_lookups c ON c.lookup_id = f.client_type_id
    JOIN flow_lookups s ON s.lookup_id = f.sector_id
)
SELECT kind, year, month, client_type, market_type_name, sec_code,
       count(*) AS row_count, TRY_CAST(sum(net_volume) AS BIGINT) AS net_volume, sum(usd) AS usd
FROM facts
GROUP BY kind, year, month, CUBE (client_type, market_type_name, sec_code)

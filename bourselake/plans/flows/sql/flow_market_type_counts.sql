-- uses: investor_flows_clean
SELECT kind, market_type, count(*) AS row_count, min(flow_date) AS first_date, max(flow_date) AS last_date,
       (SELECT count(*) FROM investor_flows_clean every WHERE every.kind = f.kind) AS kind_row_count
FROM investor_flows_clean f
GROUP BY kind, market_type

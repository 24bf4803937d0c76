-- uses: dated_flow_lines
WITH files AS (
    SELECT exchange_id, kind, flow_date, file_path, max(arrived_at) AS arrival,
           count(*) FILTER (is_clean) AS row_count,
           coalesce(sum(net_value) FILTER (is_clean), 0) AS net_value,
           coalesce(sum(usd) FILTER (is_clean), 0) AS usd
    FROM dated_flow_lines
    WHERE flow_date IS NOT NULL
    GROUP BY ALL
)
SELECT exchange_id, kind, flow_date, file_path,
       count(*) OVER (PARTITION BY exchange_id, kind, flow_date) AS file_count, row_count, net_value, usd
FROM files
QUALIFY row_number() OVER (PARTITION BY exchange_id, kind, flow_date ORDER BY arrival DESC, file_path DESC) = 1

-- uses: flow_file_audit
WITH contents AS (
    SELECT exchange_id, file_path,
           list([client_type, sec_code, sector_name, market_type, buy_volume, buy_value, sell_volume, sell_value,
                 net_volume, net_value, usd] ORDER BY line_no) AS content
    FROM flow_rows
    GROUP BY ALL
)
SELECT exchange_id, file_path, kind, flow_date,
       first_value(file_path) OVER alike AS original_path,
       first_value(flow_date) OVER alike AS original_date
FROM contents JOIN flow_file_audit USING (exchange_id, file_path)
WHERE status = 'loaded'
WINDOW alike AS (PARTITION BY exchange_id, kind, content ORDER BY flow_date, file_path)
QUALIFY flow_date > original_date

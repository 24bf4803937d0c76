-- uses: investor_flows_clean
SELECT kind,
       row_number() OVER (PARTITION BY kind ORDER BY flow_date, exchange_id, file_path, line_no)::INT AS row_rank,
       flow_date, exchange_id, file_path, line_no, client_type, sec_code, sector_name, market_type,
       buy_volume, buy_value, sell_volume, sell_value, net_volume, net_value, usd
FROM investor_flows_clean
QUALIFY row_rank <= 5

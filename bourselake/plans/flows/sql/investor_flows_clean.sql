-- uses: dated_flow_lines
SELECT exchange_id, file_path, line_no, kind, flow_date, client_type, sec_code, sector_name, market_type,
       buy_volume, buy_value, sell_volume, sell_value, net_volume, net_value, usd,
       CASE WHEN market_type LIKE 'FUTURE CONTRACT%' THEN 'FUTURE CONTRACT' ELSE market_type END AS market_type_name,
       coalesce(list_position(
           ['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
           upper(regexp_extract(market_type, 'FUTURE CONTRACT-([\pL\pN_]+)', 1))), 0)::INT AS contract_month,
       year(flow_date)::INT AS year,
       month(flow_date)::INT AS month
FROM dated_flow_lines
WHERE is_clean

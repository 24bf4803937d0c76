-- uses: dated_flow_lines
SELECT exchange_id, file_path,
       CASE WHEN NOT well_placed THEN 'ignored'
            WHEN flow_date IS NULL THEN 'bad_name'
            WHEN NOT bool_or(is_clean) THEN 'no_data'
            ELSE 'loaded' END AS status,
       kind, flow_date,
       count(*) AS line_count,
       count(*) FILTER (is_clean) AS clean_rows,
       count(*) FILTER (is_clean AND list_count([buy_volume, sell_volume, net_volume])
                                     + list_count([buy_value, sell_value, net_value, usd]) < 7) AS null_measure_rows,
       count(*) FILTER (is_clean AND (net_volume <> buy_volume::HUGEINT + sell_volume
                                      OR abs(net_value - (buy_value + sell_value)) > 1)) AS net_mismatch_rows
FROM dated_flow_lines
GROUP BY exchange_id, file_path, well_placed, kind, flow_date

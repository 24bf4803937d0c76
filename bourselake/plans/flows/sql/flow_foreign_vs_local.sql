-- uses: investor_flows_clean
WITH sides AS (
    SELECT exchange_id, flow_date, sec_code, kind,
           sum(coalesce(net_value, 0)) AS net,
           sum(coalesce(abs(buy_value), 0) + coalesce(abs(sell_value), 0)) AS gross
    FROM investor_flows_clean
    GROUP BY ALL
)
SELECT exchange_id, flow_date, sec_code,
       f.net AS foreign_net, l.net AS local_net, f.gross AS foreign_gross, l.gross AS local_gross,
       f.gross::DOUBLE / nullif(f.gross + l.gross, 0)::DOUBLE AS foreign_share
FROM (SELECT * FROM sides WHERE kind = 'fipi') f
FULL JOIN (SELECT * FROM sides WHERE kind = 'lipi') l USING (exchange_id, flow_date, sec_code)

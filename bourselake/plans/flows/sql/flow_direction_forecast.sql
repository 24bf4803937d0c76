-- uses: investor_flows_clean
-- Leaves out buy_probability, which is the model's.
WITH observations AS (
    SELECT exchange_id, kind, trim(client_type, e' \t\r\n') AS client_type, sec_code, flow_date,
           sum(coalesce(net_value, 0)) > 0 AS net_buyer
    FROM investor_flows_clean
    WHERE client_type IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM observations
QUALIFY dense_rank() OVER (ORDER BY flow_date DESC) <= ceil(count(DISTINCT flow_date) OVER () / 5)

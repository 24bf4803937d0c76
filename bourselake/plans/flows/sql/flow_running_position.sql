-- uses: daily_dollar_flows
SELECT d.exchange_id, d.kind, d.client_type, d.flow_date, d.net_usd,
       sum(e.net_usd) FILTER (e.flow_date >= date_trunc('month', d.flow_date)) AS month_to_date_usd,
       sum(e.net_usd) FILTER (year(e.flow_date) = year(d.flow_date)) AS year_to_date_usd,
       sum(e.net_usd) FILTER (e.flow_date >= d.flow_date - 29) AS trailing_30d_usd,
       sum(e.net_usd) AS cumulative_usd
FROM daily_dollar_flows d
JOIN daily_dollar_flows e
  ON e.exchange_id = d.exchange_id AND e.kind = d.kind AND e.client_type IS NOT DISTINCT FROM d.client_type
 AND e.flow_date <= d.flow_date
GROUP BY ALL

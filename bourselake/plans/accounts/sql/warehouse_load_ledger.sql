-- uses: investor_flows_clean, flow_warehouse_load, unmapped_flow_rows
-- uses: typed_price_lines, symbol_ids, winning_bars, daily_facts_load
SELECT 'investor_flows' AS table_name, (SELECT count(*) FROM flow_rows) AS rows_read, count(*) AS rows_stored,
       (SELECT count(*) FROM unmapped_flow_rows) AS rows_quarantined,
       (SELECT count(*) FROM flow_rows) - (SELECT count(*) FROM investor_flows_clean) AS rows_skipped,
       coalesce(sum(buy_volume), 0)::DECIMAL(38, 0) AS stored_quantity
FROM flow_warehouse_load
UNION ALL
SELECT 'stock_daily', count(*), (SELECT count(*) FROM winning_bars),
       count(*) FILTER (stock_id IS NULL OR trade_date IS NULL),
       count(*) FILTER (stock_id IS NOT NULL AND trade_date IS NOT NULL) - (SELECT count(*) FROM winning_bars),
       (SELECT coalesce(sum(volume), 0)::DECIMAL(38, 0) FROM winning_bars)
FROM typed_price_lines LEFT JOIN symbol_ids USING (symbol)
UNION ALL
SELECT table_name, count(outcome), count(*) FILTER (outcome = 'stored'), count(*) FILTER (outcome <> 'stored'), 0,
       coalesce(sum(quantity) FILTER (outcome = 'stored'), 0)::DECIMAL(38, 0)
FROM unnest(['futures_market', 'broker_trades', 'cross_trades', 'open_interest', 'index_weights']) AS names (table_name)
LEFT JOIN daily_facts_load USING (table_name)
GROUP BY table_name

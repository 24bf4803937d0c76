-- uses: dated_flow_lines
WITH totals AS (
    SELECT *, lag(line_no) OVER (PARTITION BY exchange_id, file_path, market_type ORDER BY line_no) AS previous_line
    FROM dated_flow_lines
    WHERE flow_date IS NOT NULL AND market_type IN ('TOTAL', 'GRAND-TOTAL')
), compared AS (
    SELECT t.exchange_id, t.file_path, t.line_no, t.market_type AS total_kind,
           count(d.line_no) AS detail_rows,
           TRY_CAST(min(t.buy_volume) - coalesce(sum(d.buy_volume), 0) AS BIGINT) AS buy_volume_diff,
           TRY_CAST(min(t.sell_volume) - coalesce(sum(d.sell_volume), 0) AS BIGINT) AS sell_volume_diff,
           min(t.buy_value) - coalesce(sum(d.buy_value), 0) AS buy_value_diff,
           min(t.sell_value) - coalesce(sum(d.sell_value), 0) AS sell_value_diff
    FROM totals t
    LEFT JOIN dated_flow_lines d
      ON d.exchange_id = t.exchange_id AND d.file_path = t.file_path AND d.is_clean
     AND (t.market_type = 'GRAND-TOTAL' OR (d.line_no < t.line_no AND coalesce(d.line_no > t.previous_line, true)))
    GROUP BY ALL
)
SELECT *,
       (buy_volume_diff = 0 AND sell_volume_diff = 0
        AND abs(buy_value_diff) <= detail_rows AND abs(sell_value_diff) <= detail_rows) IS TRUE AS balanced
FROM compared

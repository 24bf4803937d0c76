-- uses: index_snapshots, daily_quotes_upsert
WITH days AS (
    SELECT q.exchange_id, trade_date, d.index_date AS weights_date, count(*) AS member_count,
           sum(index_weight) AS covered_weight,
           sum(index_weight::DOUBLE * (close_price::DOUBLE / ldcp::DOUBLE - 1)) / sum(index_weight)::DOUBLE
               AS index_return
    FROM daily_quotes_upsert q
    ASOF JOIN (SELECT DISTINCT exchange_id, index_date FROM index_snapshots) d
      ON d.exchange_id = q.exchange_id AND trade_date > d.index_date
    JOIN index_snapshots s ON s.exchange_id = q.exchange_id AND s.index_date = d.index_date AND s.symbol = q.symbol
    WHERE market = 'ready' AND close_price > 0 AND ldcp > 0 AND index_weight > 0
    GROUP BY ALL
)
SELECT *, 1000 * product(1 + index_return) OVER (PARTITION BY exchange_id ORDER BY trade_date) AS index_level FROM days

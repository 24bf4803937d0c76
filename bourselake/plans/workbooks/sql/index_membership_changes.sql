-- uses: index_snapshots
WITH steps AS (
    SELECT exchange_id, index_date, lag(index_date) OVER (PARTITION BY exchange_id ORDER BY index_date) AS previous_date
    FROM (SELECT DISTINCT exchange_id, index_date FROM index_snapshots)
    QUALIFY previous_date IS NOT NULL
)
SELECT steps.exchange_id, steps.index_date, symbol,
       CASE WHEN min(s.index_date) = steps.index_date THEN 'added' ELSE 'removed' END AS change_kind,
       previous_date, min(index_weight) AS index_weight
FROM steps JOIN index_snapshots s
  ON s.exchange_id = steps.exchange_id AND s.index_date IN (steps.index_date, previous_date)
GROUP BY steps.exchange_id, steps.index_date, symbol, previous_date
HAVING count(*) = 1

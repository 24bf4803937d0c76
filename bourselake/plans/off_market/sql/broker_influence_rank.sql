-- uses: trades_between_members
WITH RECURSIVE edges AS (
    SELECT exchange_id, seller, buyer, sum(trade_value)::DOUBLE AS weight
    FROM trades_between_members
    WHERE trade_value > 0
    GROUP BY ALL
), members AS (
    SELECT exchange_id, code, count(DISTINCT other) AS counterparties, sum(sold) AS sold,
           count(*) OVER (PARTITION BY exchange_id) AS n
    FROM (SELECT exchange_id, seller AS code, buyer AS other, weight AS sold FROM edges
          UNION ALL SELECT exchange_id, buyer, seller, 0 FROM edges)
    GROUP BY exchange_id, code
), transitions AS MATERIALIZED (
    SELECT a.exchange_id, a.code AS giver, b.code AS taker, a.n,
           CASE WHEN a.sold = 0 THEN 1 / a.n ELSE coalesce(e.weight, 0) / a.sold END AS share
    FROM members a
    JOIN members b ON b.exchange_id = a.exchange_id
    LEFT JOIN edges e ON e.exchange_id = a.exchange_id AND e.seller = a.code AND e.buyer = b.code
), scores AS (
    SELECT exchange_id, code, 0 AS step, 1 / n AS score FROM members
    UNION ALL
    SELECT t.exchange_id, taker, step + 1, 0.15 / n + 0.85 * sum(score * share)
    FROM scores s JOIN transitions t ON t.exchange_id = s.exchange_id AND t.giver = s.code
    WHERE step < 20
    GROUP BY t.exchange_id, taker, step, n
)
SELECT exchange_id, code AS member_code, score, counterparties
FROM scores JOIN members USING (exchange_id, code)
WHERE step = 20

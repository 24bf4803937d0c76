-- uses: trades_between_members
WITH RECURSIVE sides AS MATERIALIZED (
    SELECT exchange_id, settlement_date,
           unnest([buyer, seller]) AS member_code, unnest([seller, buyer]) AS other,
           unnest([trade_value, -trade_value]) AS paid
    FROM trades_between_members
    WHERE settlement_date IS NOT NULL
), reach AS (
    SELECT exchange_id, settlement_date, member_code, member_code AS reached FROM sides
    UNION
    SELECT r.exchange_id, r.settlement_date, r.member_code, s.other
    FROM reach r
    JOIN sides s
      ON s.exchange_id = r.exchange_id AND s.settlement_date = r.settlement_date AND s.member_code = r.reached
)
SELECT *
FROM (SELECT exchange_id, settlement_date, member_code, min(reached) AS group_code, count(*)::INT AS group_size
      FROM reach GROUP BY ALL)
JOIN (SELECT exchange_id, settlement_date, member_code, coalesce(sum(paid), 0) AS net_payable FROM sides GROUP BY ALL)
USING (exchange_id, settlement_date, member_code)

-- uses: daily_quotes_upsert
WITH days AS (
    SELECT exchange_id, trade_date,
           count(*) FILTER (close_price > ldcp) AS advancers,
           count(*) FILTER (close_price < ldcp) AS decliners,
           count(*) FILTER (close_price = ldcp) AS unchanged,
           TRY_CAST(coalesce(sum(volume) FILTER (volume > 0), 0) AS BIGINT) AS traded_volume,
           coalesce(sum(close_price * volume) FILTER (volume > 0), 0) AS traded_value
    FROM daily_quotes_upsert
    WHERE market = 'ready' AND close_price > 0 AND ldcp > 0
    GROUP BY ALL
)
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY exchange_id ORDER BY trade_date))::BIGINT
           AS advance_decline_line
FROM days

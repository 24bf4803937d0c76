-- uses: meeting_calendar_upsert, winning_bars
WITH around AS (
    SELECT m.stock_id, meeting_date,
           list(close_price ORDER BY trade_date DESC) FILTER (trade_date < meeting_date) AS earlier,
           list(close_price ORDER BY trade_date) FILTER (trade_date > meeting_date) AS later
    FROM (SELECT DISTINCT stock_id, meeting_at::DATE AS meeting_date FROM meeting_calendar_upsert) m
    LEFT JOIN winning_bars b ON b.stock_id = m.stock_id AND close_price > 0
    WHERE m.stock_id IS NOT NULL
    GROUP BY ALL
)
SELECT stock_id, meeting_date, earlier[1] AS close_before, later[1] AS close_after, later[5] AS close_after_5,
       later[1]::DOUBLE / earlier[1]::DOUBLE - 1 AS reaction,
       later[5]::DOUBLE / earlier[1]::DOUBLE - 1 AS reaction_5
FROM around

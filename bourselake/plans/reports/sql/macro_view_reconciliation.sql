-- uses: report_macro_view, daily_quotes_upsert
WITH printed AS (
    SELECT m.file_id, m.exchange_id, m.report_date,
           m.advancers + g.advancers AS advancers, m.decliners + g.decliners AS decliners,
           m.neutral + g.neutral AS neutral, m.traded_volume + g.traded_volume AS traded_volume
    FROM report_macro_view m JOIN report_macro_view g ON g.file_id = m.file_id
    WHERE m.board = 'Main Board' AND g.board = 'GEM Board'
), counted AS (
    SELECT exchange_id, trade_date, sum(greatest(volume, 0)) AS traded_volume,
           count(*) FILTER (close_price > ldcp AND ldcp > 0) AS advancers,
           count(*) FILTER (close_price < ldcp AND close_price > 0) AS decliners,
           count(*) FILTER (close_price = ldcp AND ldcp > 0) AS unchanged
    FROM daily_quotes_upsert WHERE market = 'ready' GROUP BY ALL
)
SELECT p.*, p.advancers - b.advancers AS advancers_diff, p.decliners - b.decliners AS decliners_diff,
       p.neutral - b.unchanged AS neutral_diff, p.traded_volume - TRY_CAST(b.traded_volume AS BIGINT) AS traded_volume_diff
FROM printed p LEFT JOIN counted b ON b.exchange_id = p.exchange_id AND b.trade_date = p.report_date

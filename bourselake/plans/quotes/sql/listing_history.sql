-- uses: daily_quotes_upsert
WITH days AS (
    SELECT exchange_id, symbol, trade_date, trim(company, e' \t\r\n') AS company, sector_code
    FROM daily_quotes_upsert
    WHERE market = 'ready' AND company IS NOT NULL AND sector_code IS NOT NULL
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY exchange_id, symbol ORDER BY trade_date)
           - row_number() OVER (PARTITION BY exchange_id, symbol, company, sector_code ORDER BY trade_date) AS island
    FROM days
)
SELECT exchange_id, symbol, min(trade_date) AS valid_from,
       lead(min(trade_date)) OVER (PARTITION BY exchange_id, symbol ORDER BY min(trade_date)) AS valid_to,
       company, sector_code, count(*) AS quote_days
FROM islands
GROUP BY exchange_id, symbol, company, sector_code, island

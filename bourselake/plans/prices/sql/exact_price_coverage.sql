-- uses: typed_price_lines
-- The true numbers that approx_price_coverage estimates.
SELECT period, count(*) AS row_count, count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, trade_date)) AS bars
FROM (
    SELECT *, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS period
    FROM typed_price_lines
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
)
GROUP BY period

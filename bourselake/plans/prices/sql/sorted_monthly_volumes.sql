-- uses: winning_bars
-- The volumes whose quantiles approx_volume_quantiles estimates.
SELECT exchange_id, date_trunc('month', trade_date)::DATE AS month_start, list(volume ORDER BY volume) AS volumes
FROM winning_bars JOIN stocks USING (stock_id) LEFT JOIN industries USING (industry_id)
WHERE volume > 0
GROUP BY ALL

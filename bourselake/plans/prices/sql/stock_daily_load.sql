-- uses: winning_bars
SELECT * EXCLUDE (source_file),
       year(trade_date)::INT AS year, month(trade_date)::INT AS month,
       (isodow(trade_date) - 1)::INT AS weekday, quarter(trade_date)::INT AS quarter,
       DATE '2025-02-03' AS added_date, 1000 AS added_by, DATE '2025-02-03' AS modified_date, 1000 AS modified_by
FROM winning_bars

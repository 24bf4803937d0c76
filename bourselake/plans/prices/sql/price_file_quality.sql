-- uses: typed_price_lines
SELECT file_name, count(*) AS line_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) - count(trade_date) AS bad_dates,
       count(trade_date) - count(DISTINCT trade_date) AS repeated_dates,
       count(*) FILTER (volume IS NULL OR list_count([open_price, high_price, low_price, close_price]) < 4)
           AS missing_figures,
       count(*) FILTER (list_count([high_price, low_price, close_price]) = 3
                        AND (close_price < low_price OR close_price > high_price)) AS close_outside_range
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM typed_price_lines)
GROUP BY file_name

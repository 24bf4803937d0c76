-- uses: section_grid_rows
WITH page AS (
    SELECT *,
           min(place) FILTER (contains(array_to_string(filled, '|'), 'PUBLICLY ISSUED DEBT SECURITIES'))
               OVER (PARTITION BY file_id) AS stop
    FROM section_grid_rows
    WHERE section_no = 1 AND page_no = first_page AND is_main
), figures AS (
    SELECT file_id, exchange_id, report_date, place, replace(filled[1], ',', '') AS label,
           unnest(['Main Board', 'GEM Board']) AS board,
           regexp_extract(
               replace(unnest([filled[2], filled[4]]), ',', ''), '^[ \t\r\n]*(-?\d+(\.\d+)?)[ \t\r\n]*$', 1) AS figure
    FROM page
    WHERE len(filled) = 4 AND (stop IS NULL OR place < stop)
)
SELECT file_id, board, exchange_id, report_date,
       TRY_CAST(arg_min(figure, place) FILTER (label = 'Listed Companies') AS BIGINT) AS listed_companies,
       TRY_CAST(arg_min(figure, place) FILTER (label = 'Paid-up Capital') AS DECIMAL(24, 4)) AS paid_up_capital,
       TRY_CAST(arg_min(figure, place) FILTER (label = 'Market Cap') AS DECIMAL(24, 4)) AS market_cap,
       TRY_CAST(arg_min(figure, place) FILTER (label = 'Traded Volume') AS BIGINT) AS traded_volume,
       TRY_CAST(arg_min(figure, place) FILTER (label = 'Advancers') AS BIGINT) AS advancers,
       TRY_CAST(arg_min(figure, place) FILTER (label = 'Decliners') AS BIGINT) AS decliners,
       TRY_CAST(arg_min(figure, place) FILTER (label = 'Neutral') AS BIGINT) AS neutral,
       TRY_CAST(arg_min(figure, place) FILTER (label = 'Total') AS BIGINT) AS total
FROM figures
GROUP BY ALL

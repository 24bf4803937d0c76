-- uses: section_grid_rows
WITH from_title AS (
    SELECT *, list_transform(filled, lambda c: regexp_replace(c, '[\s\pZ]+', ' ', 'g')) AS spaced
    FROM section_grid_rows
    WHERE section_no = 13 AND page_no = first_page AND is_main
    QUALIFY place >= min(place) FILTER (contains(cells[1], 'SECTION 13: MAIN BOARD DATA FOR THE LAST 6 MONTHS'))
                     OVER (PARTITION BY file_id)
), section AS (
    SELECT *,
           list_transform(spaced[2:], lambda c: TRY_CAST(
               regexp_extract(trim(replace(c, ',', '')), '^-?\d+(\.\d+)?$') AS DECIMAL(24, 4))) AS figure
    FROM from_title
    QUALIFY (place > min(place) FILTER (list_contains(spaced, 'SECTION 14: DEFAULTER SEGMENT'))
                     OVER (PARTITION BY file_id)) IS NOT TRUE
)
SELECT file_id, table_no, row_no, exchange_id, report_date, replace(spaced[1], ',', '') AS month_label,
       figure[1] AS listed_capital, figure[2] AS market_cap, figure[3] AS ready_turnover,
       figure[4] AS futures_turnover, figure[5] AS lead_index, figure[6] AS all_share_index
FROM section
WHERE len(spaced) = 7 AND list_count(figure) > 0

-- uses: section_grid_rows
WITH page AS (
    SELECT *,
           min(place) FILTER (contains(array_to_string(filled, '|'), 'PUBLICLY ISSUED DEBT SECURITIES'))
               OVER (PARTITION BY file_id) AS stop
    FROM section_grid_rows
    WHERE section_no = 1 AND page_no = first_page AND is_main
), figures AS (
    SELECT file_id, table_no, row_no, unnest(['Main Board', 'GEM Board']) AS board, exchange_id, report_date,
           replace(filled[1], ',', '') AS metric, replace(unnest([filled[2], filled[4]]), ',', '') AS figure_text
    FROM page
    WHERE len(filled) = 4 AND (stop IS NULL OR place < stop)
)
SELECT *, TRY_CAST(regexp_extract(figure_text, '^[ \t\r\n]*(-?\d+(\.\d+)?)[ \t\r\n]*$', 1) AS DECIMAL(24, 4)) AS figure
FROM figures

-- uses: landing_file_catalog
WITH sheet AS (
    SELECT *, list_transform(cells, lambda c: regexp_extract(c, '^[ \t\r\n]*(-?\d+(\.\d+)?)[ \t\r\n]*$', 1)) AS figure
    FROM doc_grid JOIN landing_file_catalog USING (file_id)
    WHERE feed = 'open_interest' AND page_no = 2 AND table_no = 0 AND row_no >= 6 AND list_count(cells[2:8]) = 7
)
SELECT file_id, row_no, exchange_id, file_date, cells[2] AS symbol, cells[3] AS category,
       TRY_CAST(figure[4] AS BIGINT) AS oi_contracts,
       TRY_CAST(figure[5] AS BIGINT) AS oi_volume,
       TRY_CAST(figure[6] AS DECIMAL(24, 4)) AS oi_value,
       TRY_CAST(figure[7] AS BIGINT) AS free_float,
       TRY_CAST(figure[8] AS DECIMAL(18, 4)) AS free_float_pct
FROM sheet

-- uses: landing_file_catalog
WITH sheet AS (
    SELECT *,
           max(cells) FILTER (row_no = 0) OVER (PARTITION BY file_id) AS header,
           list_transform(cells, lambda c: regexp_extract(c, '^[ \t\r\n]*(-?\d+(\.\d+)?)[ \t\r\n]*$', 1)) AS figure,
           trim(split_part(string_split(file_name, 'indhist')[-1], '.', 1), e' \t\r\n') AS date_text
    FROM doc_grid JOIN landing_file_catalog USING (file_id)
    WHERE feed = 'index_weights' AND page_no = 1 AND table_no = 0
)
SELECT file_id, row_no, exchange_id,
       try_strptime(regexp_extract(date_text, '^(\d\d-[A-Za-z]{3}-\d{4}|\d{4}-\d\d-\d\d)$'),
                    ['%d-%b-%Y', '%Y-%m-%d'])::DATE AS index_date,
       cells[list_position(header, 'SYMBOL')] AS symbol,
       TRY_CAST(figure[list_position(header, 'IDX WT %')] AS DECIMAL(18, 4)) AS index_weight,
       TRY_CAST(figure[list_position(header, 'ORD SHARES')] AS BIGINT) AS ordinary_shares
FROM sheet
WHERE row_no > 0 AND list_has_all(header, ['SYMBOL', 'IDX WT %', 'ORD SHARES'])

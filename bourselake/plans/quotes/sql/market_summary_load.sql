-- uses: landing_file_catalog, closing_lines
WITH split AS (
    SELECT file_id, line_no, exchange_id, string_split(line, '|') AS field,
           list_transform(field, lambda f: regexp_extract(f, '^[ \t\r\n]*(-?\d+(\.\d+)?)[ \t\r\n]*$', 1)) AS figure
    FROM closing_lines JOIN landing_file_catalog USING (file_id)
    WHERE extension = '.z'
)
SELECT file_id, line_no, exchange_id,
       CASE WHEN TRY_CAST(figure[3] AS INT) IN (40, 41) THEN 'futures' ELSE 'ready' END AS market,
       try_strptime(
           regexp_extract(trim(field[1], e' \t\r\n'), '^(\d\d[A-Za-z]{3}\d{4}|\d{4}-\d\d-\d\d)$'),
           ['%d%b%Y', '%Y-%m-%d'])::DATE AS trade_date,
       nullif(field[2], '') AS symbol,
       TRY_CAST(figure[3] AS INT) AS sector_code,
       nullif(field[4], '') AS company,
       TRY_CAST(figure[5] AS DECIMAL(18, 4)) AS open_price,
       TRY_CAST(figure[6] AS DECIMAL(18, 4)) AS high_price,
       TRY_CAST(figure[7] AS DECIMAL(18, 4)) AS low_price,
       TRY_CAST(figure[8] AS DECIMAL(18, 4)) AS close_price,
       TRY_CAST(figure[9] AS BIGINT) AS volume,
       TRY_CAST(figure[10] AS DECIMAL(18, 4)) AS ldcp
FROM split
WHERE trade_date IS NOT NULL

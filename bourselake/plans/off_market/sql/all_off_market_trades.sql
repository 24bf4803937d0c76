-- uses: landing_file_catalog
WITH texts AS (
    SELECT file_id, f.exchange_id, regexp_split_to_array(decode(file_bytes), '\r?\n') AS lines
    FROM landing_files f JOIN landing_file_catalog USING (file_id)
    WHERE extension = '.csv'
), numbered AS (
    SELECT file_id, exchange_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM texts
), split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS field
    FROM numbered
    WHERE line_no > 4
), parsed AS (
    SELECT *,
           min(line_no) FILTER (trim(field[1], e' \t\r\n') = 'CROSS') OVER (PARTITION BY file_id) AS banner,
           list_transform(field[1:2], lambda f: try_strptime(
               regexp_replace(regexp_extract(trim(f, e' \t\r\n'), '^\d\d-[A-Za-z]{3}-\d\d$'), '(\d\d)$', '20\1'),
               '%d-%b-%Y')::DATE) AS dates,
           list_transform(field, lambda f: regexp_extract(f, '^[ \t\r\n]*(-?\d+(\.\d+)?)[ \t\r\n]*$', 1)) AS figure
    FROM split
)
SELECT file_id, line_no, exchange_id,
       CASE WHEN line_no > banner THEN 'cross' ELSE 'broker' END AS trade_kind,
       dates[1] AS trade_date,
       dates[2] AS settlement_date,
       nullif(split_part(field[3], ' ', 2), '') AS buyer,
       nullif(split_part(field[3], ' ', 4), '') AS seller,
       field[3] AS member_code, field[4] AS symbol, field[5] AS company,
       TRY_CAST(figure[6] AS BIGINT) AS turnover,
       TRY_CAST(figure[7] AS DECIMAL(18, 4)) AS rate,
       TRY_CAST(figure[8] AS DECIMAL(24, 4)) AS trade_value
FROM parsed
WHERE dates[1] IS NOT NULL

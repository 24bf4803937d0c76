-- uses: section_grid_rows
WITH kept AS (
    SELECT * REPLACE (cells[2:] AS cells)
    FROM section_grid_rows g
    WHERE section_no = 5 AND is_main
    QUALIFY len(filled) = max(len(g.cells)) OVER (PARTITION BY file_id, page_no)
), headed AS (
    SELECT *, first_value(cells) OVER page AS header
    FROM kept
    WINDOW page AS (PARTITION BY file_id, page_no ORDER BY place)
    QUALIFY row_number() OVER page > 1
)
SELECT file_id, page_no, table_no, row_no, exchange_id, report_date,
       cells[list_position(header, 'Symbol')] AS symbol,
       cells[list_position(header, 'Company')] AS company,
       try_strptime(
           regexp_extract(
               trim(cells[list_position(header, 'Date')], e' \t\r\n') || ' '
                   || trim(cells[list_position(header, 'Time')], e' \t\r\n'),
               '(?i)^\d\d-[a-z]{3}-\d{4} \d\d:\d\d( [ap]m)?$'),
           ['%d-%b-%Y %H:%M', '%d-%b-%Y %I:%M %p']) AS meeting_at,
       cells[list_position(header, 'City')] AS city,
       cells[list_position(header, 'Subject')] AS subject
FROM headed

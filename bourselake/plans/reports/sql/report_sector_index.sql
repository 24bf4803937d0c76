-- uses: section_grid_rows
WITH before_marker AS (
    SELECT * FROM section_grid_rows
    WHERE section_no = 12
    QUALIFY (place >= min(place) FILTER (contains(array_to_string(filled, '|'),
                                                  'SECTION 13: MAIN BOARD DATA FOR THE LAST 6 MONTHS'))
                      OVER (PARTITION BY file_id, page_no)) IS NOT TRUE
), kept AS (
    SELECT * FROM before_marker QUALIFY len(filled) = max(len(filled)) OVER (PARTITION BY file_id, page_no)
), headed AS (
    SELECT *,
           list_transform(first_value(filled) OVER page, lambda c: replace(c, e'\n', ' ')) AS header,
           list_transform(filled, lambda c: trim(replace(c, ',', ''), e' \t\r\n')) AS cleaned
    FROM kept
    WINDOW page AS (PARTITION BY file_id, page_no ORDER BY place)
    QUALIFY row_number() OVER page > 1
), by_column AS (
    SELECT *, 1 + list_position(header[2:], 'Sector Name') AS name_column,
           generate_subscripts(header, 1)::INT AS column_no
    FROM headed
)
SELECT file_id, page_no, table_no, row_no, column_no, exchange_id, report_date,
       replace(cleaned[name_column], e'\n', ' ') AS sector_name,
       header[column_no] AS measure,
       TRY_CAST(regexp_extract(cleaned[column_no], '^-?\d+(\.\d+)?$') AS DECIMAL(24, 4)) AS figure
FROM by_column
WHERE column_no > 1 AND column_no <> name_column

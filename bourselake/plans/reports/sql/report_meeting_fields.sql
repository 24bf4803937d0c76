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
), timed AS (
    SELECT *,
           try_strptime(
               regexp_extract(
                   trim(cells[list_position(header, 'Date')], e' \t\r\n'), '^(\d\d-[A-Za-z]{3}-\d{4}|\d{4}-\d\d-\d\d)$'),
               ['%d-%b-%Y', '%Y-%m-%d']) AS day,
           regexp_extract(
               upper(trim(cells[list_position(header, 'Time')], e' \t\r\n')),
               '^(\d\d?):([0-5]\d)(?::([0-5]\d))?(?: ?([AP])M)?$', ['hours', 'minutes', 'seconds', 'half']) AS clock,
           TRY_CAST(clock['hours'] AS INT) AS hours
    FROM headed
)
SELECT file_id, page_no, table_no, row_no, generate_subscripts(cells, 1)::INT + 1 AS column_no, exchange_id, report_date,
       unnest(header) AS field_name, unnest(cells) AS field_value,
       day + to_minutes(TRY_CAST(clock.minutes AS INT)) + to_seconds(coalesce(TRY_CAST(clock.seconds AS INT), 0))
           + to_hours(CASE WHEN clock.half = '' AND hours < 24 THEN hours
                           WHEN hours BETWEEN 1 AND 12 THEN hours % 12 + IF(clock.half = 'P', 12, 0) END) AS meeting_at
FROM timed

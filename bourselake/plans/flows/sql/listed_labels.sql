-- The client types and sectors of the CSV lists, each with the description of its last line.
WITH split AS (
    SELECT arrived_at, list_id, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM lookup_lists
), lines AS (
    SELECT arrived_at, list_id, generate_subscripts(lines, 1) AS place,
           regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
    FROM split
), fields AS (
    SELECT *, [nullif(trim(IF(f[1] = '"', replace(f[2:-2], '""', '"'), f), e' \t\r\n'), '') FOR f IN raw] AS cells
    FROM lines
), entries AS (
    SELECT l.*, unnest(['client_type', 'sector']) AS lookup_kind,
           l.cells[list_position(h.cells, unnest(['client_type_name', 'SEC CODE']))] AS lookup_key,
           unnest([NULL, l.cells[list_position(h.cells, 'SECTOR NAME')]]) AS description
    FROM fields l JOIN fields h ON h.list_id = l.list_id AND h.place = 1 AND l.place > 1
)
SELECT lookup_kind, lookup_key, description
FROM entries
WHERE lookup_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_kind, lookup_key ORDER BY arrived_at DESC, list_id DESC, place DESC) = 1

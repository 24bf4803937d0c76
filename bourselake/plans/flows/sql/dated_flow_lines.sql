-- Every flow line with what its path says, its typed figures and whether it is a detail line.
WITH parts AS (
    SELECT *, string_split(file_path, '/') AS part FROM flow_rows
), placed AS (
    SELECT *, len(part) = 3 AND part[1] IN ('fipi', 'lipi') AND part[2] <> '' AND part[3] LIKE '%.csv' AS well_placed
    FROM parts
), dated AS (
    SELECT *,
           CASE WHEN well_placed THEN try_strptime(
               regexp_extract(lower(part[3]), '^(\d\d?-\d\d?-\d{4})' || part[1], 1), '%d-%m-%Y')::DATE END AS flow_date
    FROM placed
), unsigned AS (
    SELECT * EXCLUDE (buy_volume, buy_value, sell_volume, sell_value, net_volume, net_value, usd),
           regexp_extract(
               regexp_replace(
                   regexp_replace(COLUMNS('_volume|_value|usd'), '\((.*?)\)', '-\1', 'g'), '[^0-9.-]', '', 'g'),
               '^-?(\d+\.?\d*|\.\d+)$')
    FROM dated
)
SELECT exchange_id, file_path, line_no, arrived_at, well_placed, flow_date,
       CASE WHEN flow_date IS NOT NULL THEN part[1] END AS kind,
       client_type, sec_code, sector_name, market_type,
       TRY_CAST(COLUMNS('_volume') AS BIGINT),
       TRY_CAST(COLUMNS('_value|usd') AS DECIMAL(24, 4)),
       flow_date IS NOT NULL AND sec_code IS NOT NULL AND sector_name IS NOT NULL
           AND coalesce(client_type, '') <> ' ' AS is_clean
FROM unsigned

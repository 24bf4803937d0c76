-- Every price line, copies included, with its date and figures typed.
SELECT file_name, line_no, arrived_at, symbol,
       try_strptime(
           regexp_extract(trim(trade_date, e' \t\r\n'), '^(\d\d-[A-Za-z]{3}-\d{4}|\d{4}-\d\d-\d\d)$'),
           ['%d-%b-%Y', '%Y-%m-%d'])::DATE AS trade_date,
       TRY_CAST(regexp_extract(COLUMNS('_price'), '^[ \t\r\n]*(-?\d+(\.\d+)?)[ \t\r\n]*$', 1) AS DECIMAL(18, 4)),
       TRY_CAST(regexp_extract(volume, '^[ \t\r\n]*(-?\d+(\.\d+)?)[ \t\r\n]*$', 1) AS BIGINT) AS volume
FROM price_rows

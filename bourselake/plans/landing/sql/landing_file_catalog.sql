WITH dotted AS (
    SELECT *, strpos(reverse(file_name), '.') AS tail FROM landing_files
), split AS (
    SELECT *,
           CASE WHEN tail > 1 AND tail < length(file_name) THEN lower(right(file_name, tail)) ELSE '' END AS extension,
           CASE WHEN tail > 1 AND tail < length(file_name) THEN left(file_name, -tail) ELSE file_name END AS stem,
           regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS iso_text
    FROM dotted
)
SELECT file_id, exchange_id, file_name, size_bytes, extension,
       regexp_replace(stem, '[^A-Za-z_]', '', 'g') AS feed_name,
       CASE WHEN extension = '.z' THEN 'market_summary'
            WHEN extension = '.csv' THEN 'off_market'
            WHEN extension = '.pdf' THEN 'report'
            WHEN extension = '.xls' AND starts_with(stem, 'fut_opn_int') THEN 'open_interest'
            WHEN extension = '.xls' THEN 'index_weights'
            ELSE 'ignored' END AS feed,
       CASE WHEN iso_text <> '' THEN TRY_CAST(iso_text AS DATE)
            ELSE try_strptime(regexp_extract(file_name, '\d\d-[A-Za-z]{3}-\d{4}'), '%d-%b-%Y')::DATE END AS file_date
FROM split

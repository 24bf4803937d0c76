-- uses: report_sector_index
WITH figures AS (
    SELECT s.* REPLACE (trim(regexp_replace(sector_name, '[\s\pZ]+', ' ', 'g')) AS sector_name), arrived_at
    FROM report_sector_index s JOIN landing_files USING (file_id)
    WHERE report_date IS NOT NULL
)
SELECT exchange_id, report_date, sector_name, measure,
       (SELECT max(industry_id) FROM industries i
        WHERE i.exchange_id = f.exchange_id
          AND trim(regexp_replace(replace(industry_name, ',', ''), '[\s\pZ]+', ' ', 'g')) = sector_name) AS industry_id,
       figure
FROM figures f
QUALIFY row_number() OVER (
    PARTITION BY exchange_id, report_date, sector_name, measure
    ORDER BY (arrived_at, file_id, page_no, table_no, row_no, column_no) DESC) = 1

-- uses: rows_per_file_and_table
-- Leaves out the reason.
SELECT file_id, exchange_id, file_date, file_name, feed
FROM landing_file_catalog
WHERE file_id IN (SELECT file_id FROM rows_per_file_and_table GROUP BY file_id HAVING sum(row_count) = 0)

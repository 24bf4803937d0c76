-- uses: rows_per_file_and_table
SELECT exchange_id, file_date, table_name, count(*) AS file_count,
       count(*) FILTER (file_rows = 0) AS rejected_files, sum(row_count)::BIGINT AS row_count
FROM (SELECT *, sum(row_count) OVER (PARTITION BY file_id) AS file_rows FROM rows_per_file_and_table)
GROUP BY ALL

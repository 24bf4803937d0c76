-- uses: rows_per_file_and_table
SELECT * FROM rows_per_file_and_table

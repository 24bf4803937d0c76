-- uses: landing_file_catalog
SELECT f.file_id, f.exchange_id, f.file_name,
       first_value(f.file_id) OVER alike AS original_file_id,
       first_value(f.file_name) OVER alike AS original_file_name,
       (file_date <> first_value(file_date) OVER alike) IS TRUE AS stale
FROM landing_files f JOIN landing_file_catalog c ON c.file_id = f.file_id
WHERE octet_length(file_bytes) > 0
WINDOW alike AS (PARTITION BY f.exchange_id, file_bytes ORDER BY arrived_at, f.file_id)
QUALIFY f.file_id <> original_file_id

-- uses: landing_file_catalog
SELECT exchange_id, extension, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       list(file_name ORDER BY file_name) AS file_names
FROM landing_file_catalog
GROUP BY ALL

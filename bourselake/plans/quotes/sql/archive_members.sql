-- uses: landing_file_catalog, closing_archives
SELECT file_id, exchange_id, file_name,
       CASE WHEN member_names IS NULL THEN 'unreadable'
            WHEN closing_bytes IS NULL THEN 'no_member'
            WHEN closing_bytes = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       list_sort(member_names) AS member_names, closing_bytes
FROM landing_file_catalog LEFT JOIN closing_archives USING (file_id)
WHERE extension = '.z'

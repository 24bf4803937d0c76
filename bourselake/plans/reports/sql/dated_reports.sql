-- uses: landing_file_catalog
SELECT file_id, f.exchange_id,
       try_strptime(regexp_extract(creation_date_raw[3:10], '^\d{8}$'), '%Y%m%d')::DATE AS report_date
FROM landing_files f JOIN landing_file_catalog USING (file_id)
WHERE extension = '.pdf'

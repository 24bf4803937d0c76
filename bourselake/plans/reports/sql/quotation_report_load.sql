-- uses: report_macro_view, report_board_meetings, report_sector_index, report_six_month_summary
WITH stored AS (
    SELECT file_id, 1 AS section_no FROM report_macro_view
    UNION ALL SELECT file_id, 5 FROM report_board_meetings
    UNION ALL SELECT file_id, 12 FROM report_sector_index
    UNION ALL SELECT file_id, 13 FROM report_six_month_summary
)
SELECT file_id, section_no, r.exchange_id, r.report_date,
       CASE WHEN first_page IS NULL THEN 'absent' WHEN n IS NULL THEN 'empty' ELSE 'loaded' END AS status,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest([1, 5, 12, 13]) AS section_no FROM dated_reports) r
LEFT JOIN report_section_pages USING (file_id, section_no)
LEFT JOIN (SELECT file_id, section_no, count(*) AS n FROM stored GROUP BY ALL) USING (file_id, section_no)

-- uses: dated_reports
SELECT file_id, section_no, exchange_id, report_date,
       list(page_no ORDER BY page_no) AS page_nos, min(page_no) AS first_page, max(page_no) AS last_page
FROM dated_reports
JOIN doc_pages USING (file_id)
JOIN (VALUES (1, 'SECTION 1: MACRO VIEW OF THE MARKET'),
             (5, 'SECTION 5: BOARD MEETINGS'),
             (12, 'SECTION 12: ALL SHARES INDEX REPORT (SECTOR WISE)'),
             (13, 'SECTION 13: MAIN BOARD DATA FOR THE LAST 6 MONTHS')) titles (section_no, title)
  ON contains(page_text, title)
WHERE page_no <> 1
GROUP BY ALL

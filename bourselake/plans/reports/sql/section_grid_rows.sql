-- uses: report_section_pages
-- The grid rows on each section's pages, with their place on the page and their cells without nulls.
SELECT g.*, section_no, exchange_id, report_date, first_page,
       row_number() OVER (PARTITION BY g.file_id, section_no, page_no ORDER BY table_no, row_no) AS place,
       list_filter(cells, lambda c: c IS NOT NULL) AS filled
FROM report_section_pages s JOIN doc_grid g ON g.file_id = s.file_id AND page_no BETWEEN first_page AND last_page

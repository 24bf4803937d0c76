-- uses: report_board_meetings, symbol_ids
SELECT m.exchange_id, symbol, meeting_at, stock_id, city, subject,
       min(report_date) OVER (PARTITION BY m.exchange_id, symbol, meeting_at) AS first_announced,
       report_date AS last_announced
FROM report_board_meetings m JOIN landing_files USING (file_id) LEFT JOIN symbol_ids USING (symbol)
WHERE meeting_at IS NOT NULL AND report_date IS NOT NULL AND symbol <> ''
QUALIFY row_number() OVER (
    PARTITION BY m.exchange_id, symbol, meeting_at
    ORDER BY report_date DESC, arrived_at DESC, file_id DESC, page_no DESC, table_no DESC, row_no DESC) = 1

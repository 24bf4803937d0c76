-- uses: index_weights_load
SELECT w.exchange_id, index_date, symbol, index_weight
FROM index_weights_load w JOIN landing_files USING (file_id)
WHERE index_date IS NOT NULL AND symbol <> ''
QUALIFY rank() OVER (PARTITION BY w.exchange_id, index_date ORDER BY arrived_at DESC, file_id DESC) = 1
    AND row_no = max(row_no) OVER (PARTITION BY file_id, symbol)

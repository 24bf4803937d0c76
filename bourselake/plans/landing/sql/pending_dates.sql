-- uses: feed_manifest
SELECT DISTINCT exchange_id, feed_date
FROM feed_manifest m
WHERE NOT EXISTS (
    SELECT 1 FROM landing_files f WHERE f.exchange_id = m.exchange_id AND contains(f.file_name, m.feed_date::VARCHAR)
)

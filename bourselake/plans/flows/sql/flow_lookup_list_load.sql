-- uses: listed_labels, unmapped_flow_rows
-- Leaves out the new ids.
SELECT lookup_kind, lookup_key, description, DATE '2025-02-03' AS added_date,
       (SELECT count(*) FROM unmapped_flow_rows
        WHERE trim(IF(lookup_kind = 'sector', sec_code, client_type), e' \t\r\n') = lookup_key) AS waiting_rows
FROM listed_labels l
ANTI JOIN flow_lookups s ON s.lookup_kind = l.lookup_kind AND trim(s.lookup_key, e' \t\r\n') = l.lookup_key

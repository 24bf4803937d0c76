-- uses: entity_orphans, report_macro_view, report_board_meetings, symbol_ids
WITH master AS (
    SELECT entity, entity_id, reason IS NULL AS stored
    FROM (SELECT place_kind AS entity, place_id AS entity_id FROM places WHERE place_kind IN ('country', 'city')
          UNION ALL SELECT 'exchange', exchange_id FROM exchanges
          UNION ALL SELECT 'industry', industry_id FROM industries
          UNION ALL SELECT 'stock', stock_id FROM stocks)
    LEFT JOIN entity_orphans USING (entity, entity_id)
), offered AS (
    SELECT entity, stored FROM master
    UNION ALL
    SELECT 'stock_facts', stock_id IN (SELECT entity_id FROM master WHERE entity = 'stock' AND stored)
    FROM stocks WHERE facts IS NOT NULL
    UNION ALL
    SELECT 'macro_view', exchange_id IN (SELECT entity_id FROM master WHERE entity = 'exchange' AND stored)
    FROM report_macro_view
    UNION ALL
    SELECT 'meeting', (stock_id IN (SELECT entity_id FROM master WHERE entity = 'stock' AND stored)
                       AND city_id IN (SELECT entity_id FROM master WHERE entity = 'city' AND stored)) IS TRUE
    FROM report_board_meetings
    LEFT JOIN symbol_ids USING (symbol)
    LEFT JOIN (SELECT place_name AS city, max(place_id) AS city_id FROM places WHERE place_kind = 'city' GROUP BY ALL)
    USING (city)
)
SELECT entity, count(stored) AS offered_rows, count(*) FILTER (stored) AS stored_rows,
       count(*) FILTER (NOT stored) AS rejected_rows
FROM (SELECT unnest(['country', 'city', 'exchange', 'industry', 'stock', 'stock_facts', 'macro_view', 'meeting'])
    AS entity)
LEFT JOIN offered USING (entity)
GROUP BY entity

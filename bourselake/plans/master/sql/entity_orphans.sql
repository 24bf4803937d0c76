WITH RECURSIVE nodes AS (
    SELECT place_kind AS entity, place_id AS entity_id, 'country' AS parent, country_id AS parent_id
    FROM places WHERE place_kind IN ('country', 'city')
    UNION ALL SELECT 'exchange', exchange_id, 'country', country_id FROM exchanges
    UNION ALL SELECT 'industry', industry_id, 'exchange', exchange_id FROM industries
    UNION ALL SELECT 'stock', stock_id, 'industry', industry_id FROM stocks
), sound AS (
    SELECT entity, entity_id FROM nodes WHERE entity = 'country'
    UNION
    SELECT n.entity, n.entity_id FROM nodes n JOIN sound s ON s.entity = n.parent AND s.entity_id = n.parent_id
)
SELECT n.entity, n.entity_id, n.parent_id,
       CASE WHEN n.parent_id IS NULL THEN 'null_parent'
            WHEN p.entity_id IS NULL THEN 'unknown_parent'
            ELSE 'rejected_parent' END AS reason
FROM nodes n
LEFT JOIN nodes p ON p.entity = n.parent AND p.entity_id = n.parent_id
WHERE NOT EXISTS (SELECT 1 FROM sound s WHERE s.entity = n.entity AND s.entity_id = n.entity_id)

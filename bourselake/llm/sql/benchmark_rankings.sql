-- The twenty documents with the highest whole-number BM25 score for each benchmark item.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), counted AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counted
    WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT id) AS n_docs, sum(tf) AS n_terms FROM counted WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc_id, sum(
        item.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * postings.tf) // (1000 * postings.tf + 12 * (75 + (25 * n * n_docs) // n_terms)))
    )::BIGINT AS score
    FROM counted AS item JOIN postings USING (term), corpus
    WHERE item.is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20

-- Where the four most common licence notices stand in each document.
WITH phrases (phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'), ('mit license', 'mit')
), worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT
        doc_id,
        generate_subscripts(words, 1) - 1 AS place,
        unnest([array_to_string(words[at_word:at_word + 3], ' ') FOR at_word IN range(1, len(words) + 1)]) AS onward
    FROM worded
), found AS (
    SELECT doc_id, place, label FROM places JOIN phrases ON starts_with(onward || ' ', phrase || ' ')
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
GROUP BY doc_id

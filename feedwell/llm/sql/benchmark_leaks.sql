WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        len(words) AS n_words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), places AS (
    SELECT * EXCLUDE (word),
        list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS ahead
    FROM (
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM texts
    )
), windows AS (
    SELECT *, array_to_string(ahead[:size], ' ') AS passage
    FROM places, (SELECT DISTINCT least(n_words, 10) AS size FROM places WHERE is_item)
    WHERE len(ahead) >= size AND (NOT is_item OR size = least(n_words, 10))
), hits AS (
    SELECT doc.row_no, item.id AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS word_no
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, n_words

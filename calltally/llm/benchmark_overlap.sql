WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 13) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT side, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM (
        SELECT 'item' AS side, id, words, width FROM items
        UNION ALL SELECT side, id, words, width FROM worded, (SELECT DISTINCT width FROM items) WHERE side = 'document'
    )
), hit_words AS (
    SELECT found.id, wanted.id::VARCHAR AS item_id, found.start + unnest(range(found.width)) AS word
    FROM runs found JOIN runs wanted ON found.run = wanted.run AND found.side = 'document' AND wanted.side = 'item'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'

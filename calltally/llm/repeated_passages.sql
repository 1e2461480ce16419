WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), runs AS (
    SELECT doc_id, unnest(range(len(words) - 19)) AS start,
        unnest([array_to_string(words[i + 1 : i + 20], ' ') FOR i IN range(len(words) - 19)]) AS run
    FROM worded
), repeats AS (
    SELECT doc_id, start FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded)
    ANTI JOIN (SELECT doc_id, start + unnest(range(20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)

WITH texts AS (
    SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), item_windows AS (
    SELECT id, least(len(words), 13) AS size, words[first:first + 12] AS phrase
    FROM texts, generate_series(1, greatest(len(words) - 12, 1)) AS places(first)
    WHERE kind = 'item' AND len(words) > 0
), document_windows AS (
    SELECT row_no, unnest(generate_series(1, len(words) - size + 1)) AS first,
        unnest([words[n:n + size - 1] FOR n IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM item_windows)
    WHERE kind = 'document'
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(id::VARCHAR))) AS items
    FROM (SELECT row_no, id, unnest(range(first, first + size)) AS word_no
        FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE kind = 'document'

WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS n,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
            AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), positions AS (
    SELECT id AS doc_id, position, list(word) OVER (
        PARTITION BY id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS position
        FROM texts WHERE NOT is_item
    )
), hits AS (
    SELECT doc_id, item_id::TEXT AS item_id, unnest(range(position, position + n)) AS position
    FROM (
        SELECT doc_id, position, n, array_to_string(ahead[1 : n], ' ') AS phrase
        FROM positions, (SELECT DISTINCT n FROM windows)
    ) JOIN windows USING (n, phrase)
)
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id AS doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), doc_windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item

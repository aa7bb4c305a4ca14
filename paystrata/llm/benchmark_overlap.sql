WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark),
split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND words <> []),
placed AS (
    SELECT id, is_item, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY id, is_item ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed),
hits AS (
    SELECT d.id AS doc_id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + width)) AS place
    FROM runs d, widths, runs i
    WHERE NOT d.is_item AND len(d.run) >= width
      AND i.is_item AND len(i.run) = least(i.size, 10) AND i.run = d.run[1:width]),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON id = doc_id
WHERE NOT is_item

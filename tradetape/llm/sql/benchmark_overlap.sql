-- Compare every window of every item with every passage of its size.
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
items AS (
    SELECT item_id, words, least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND size > 0
),
windows AS (
    SELECT item_id, size, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM items
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM items) ON size <= len(words) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list(DISTINCT item_id::VARCHAR) FILTER (item_id IS NOT NULL) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL

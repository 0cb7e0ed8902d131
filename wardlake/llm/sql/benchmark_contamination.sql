WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark),
split AS (
    SELECT *, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
           'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, is_item, width,
           unnest([{'start': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')}
                   FOR i IN generate_series(1, len(words) - width + 1)], recursive := true)
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)),
hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase
    WHERE i.is_item AND NOT d.is_item),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE NOT is_item

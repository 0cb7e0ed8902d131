WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest([{'start': i, 'phrase': array_to_string(words[i:i + 49], ' ')}
                           FOR i IN generate_series(1, len(words) - 49)], recursive := true)
    FROM split),
repeats AS (SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
survivors AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN survivors USING (doc_id)

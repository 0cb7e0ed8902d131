-- Walks down from the roots; a note that is never reached hangs on a loop.
WITH RECURSIVE linked AS (
    SELECT n.note_id, n.is_addendum, p.note_id AS parent
    FROM refine_clinical_notes n
    LEFT JOIN refine_clinical_notes p ON p.note_id = CASE WHEN n.is_addendum THEN n.parent_note_id END
    WHERE n.note_id IS NOT NULL
), threads AS (
    SELECT note_id, note_id AS root_note_id, 0::BIGINT AS depth,
        CASE WHEN is_addendum THEN 'orphaned' ELSE 'complete' END AS thread_status
    FROM linked
    WHERE parent IS NULL
    UNION ALL SELECT linked.note_id, root_note_id, depth + 1, thread_status
    FROM threads JOIN linked ON parent = threads.note_id
)
SELECT note_id, root_note_id, depth, coalesce(thread_status, 'cycle') AS thread_status
FROM linked LEFT JOIN threads USING (note_id)

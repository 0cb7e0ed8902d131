SELECT text['note_id'] AS note_id,
    text['patient_id'] AS patient_id,
    moment['note_date'] AS note_date,
    text['note_type'] AS note_type,
    text['author'] AS author,
    text['word_count'] AS word_count,
    flag['is_addendum'] AS is_addendum,
    text['parent_note_id'] AS parent_note_id,
    row_seq,
    received_at
FROM parsed_rows
WHERE dataset = 'clinical_notes_metadata'
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY
    list_count([patient_id, note_date::VARCHAR, note_type, author, word_count,
        is_addendum::VARCHAR, parent_note_id]) DESC, row_seq) = 1

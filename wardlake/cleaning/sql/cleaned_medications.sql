-- Every delivered version of every prescription, cleaned and scored.
SELECT text['medication_id'] AS medication_id,
    text['patient_id'] AS patient_id,
    text['medication_name'] AS medication_name,
    text['dosage'] AS dosage,
    lower(text['route']) AS route,
    lower(text['frequency']) AS frequency,
    moment['start_date'] AS start_date,
    moment['end_date'] AS end_date,
    coalesce(lower(text['status']), 'unknown') AS status,
    row_seq,
    received_at,
    list_count([patient_id, medication_name, dosage, route, frequency])
        + list_count([start_date, end_date]) AS score
FROM parsed_rows
WHERE dataset = 'medications_log'

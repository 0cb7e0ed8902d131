-- Every delivered version of every diagnosis, cleaned and scored.
SELECT text['diagnosis_id'] AS diagnosis_id,
    text['patient_id'] AS patient_id,
    text['icd10_code'] AS icd10_code,
    moment['diagnosis_date'] AS diagnosis_date,
    flag['is_primary'] AS is_primary,
    coalesce(text['severity'], 'unknown') AS severity,
    coalesce(text['status'], 'unknown') AS status,
    coalesce(text['notes'], '') AS notes,
    row_seq,
    received_at,
    list_count([patient_id, icd10_code, diagnosis_date::VARCHAR, is_primary::VARCHAR]) AS score
FROM parsed_rows
WHERE dataset = 'diagnoses_icd10'

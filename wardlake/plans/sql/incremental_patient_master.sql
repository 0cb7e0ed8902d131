WITH versions AS (
    SELECT 'lab' AS kind, lab_result_id AS id, patient_id, score, row_seq, received_at, true AS kept
    FROM cleaned_lab_results
    UNION ALL SELECT 'diagnosis', diagnosis_id, patient_id, score, row_seq, received_at, true
    FROM cleaned_diagnoses
    UNION ALL SELECT 'medication', medication_id, patient_id, score, row_seq, received_at, true
    FROM cleaned_medications
    UNION ALL SELECT 'variant', variant_id, patient_id, score, row_seq, received_at, reliable
    FROM cleaned_variants
    UNION ALL SELECT 'patient', text, text, 0, row_seq, received_at, true
    FROM parsed_cells
    WHERE dataset LIKE '%patients' AND col IN ('patient_id', 'patientid')
), earlier AS (
    SELECT patient_id
    FROM versions
    WHERE received_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY score DESC, row_seq) = 1 AND kept
)
SELECT *, NOT EXISTS (FROM earlier e WHERE e.patient_id = m.patient_id) AS is_new
FROM patient_master m

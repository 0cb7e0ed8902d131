SELECT 'patients' AS table_name, count(*) AS row_count, count(DISTINCT patient_id) AS key_count,
    count(DISTINCT patient_id) AS patient_count
FROM unify_patients
UNION ALL SELECT 'patient_master', count(*), count(DISTINCT patient_id), count(DISTINCT patient_id)
FROM patient_master
UNION ALL SELECT 'lab_results', count(*), count(DISTINCT lab_result_id), count(DISTINCT patient_id)
FROM refine_lab_results
UNION ALL SELECT 'diagnoses', count(*), count(DISTINCT diagnosis_id), count(DISTINCT patient_id)
FROM refine_diagnoses
UNION ALL SELECT 'medications', count(*), count(DISTINCT medication_id), count(DISTINCT patient_id)
FROM refine_medications
UNION ALL
SELECT 'genomics_variants', count(*), count(DISTINCT variant_id), count(DISTINCT patient_id)
FROM refine_genomics_variants
UNION ALL
SELECT 'clinical_notes_metadata', count(*), count(DISTINCT note_id), count(DISTINCT patient_id)
FROM refine_clinical_notes

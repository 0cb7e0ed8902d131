WITH records AS (
    SELECT 'lab_results' AS origin, patient_id FROM refine_lab_results
    UNION ALL SELECT 'diagnoses', patient_id FROM refine_diagnoses
    UNION ALL SELECT 'medications', patient_id FROM refine_medications
    UNION ALL SELECT 'genomics_variants', patient_id FROM refine_genomics_variants
    UNION ALL SELECT 'clinical_notes_metadata', patient_id FROM refine_clinical_notes
)
SELECT table_name, count(origin) AS row_count,
    count(origin) - count(patient_id) AS rows_without_patient,
    count(patient_id) FILTER (source_dataset IS NULL) AS rows_of_unregistered,
    count(DISTINCT patient_id) FILTER (source_dataset IS NULL) AS unregistered_patients
FROM (VALUES ('lab_results'), ('diagnoses'), ('medications'), ('genomics_variants'),
        ('clinical_notes_metadata')) AS names (table_name)
    LEFT JOIN records ON origin = table_name
    LEFT JOIN unify_patients USING (patient_id)
GROUP BY table_name

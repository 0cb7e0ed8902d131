SELECT has_patient_demographics AS has_demographics,
    lab_result_count IS NOT NULL AS has_labs,
    diagnosis_count IS NOT NULL AS has_diagnoses,
    medication_count IS NOT NULL AS has_medications,
    reliable_variant_count IS NOT NULL AS has_variants,
    count(*) AS patient_count
FROM patient_master
GROUP BY ALL

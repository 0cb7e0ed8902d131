SELECT *, source_dataset IS NOT NULL AS has_patient_demographics
FROM unify_patients
FULL JOIN patient_lab_summary USING (patient_id)
FULL JOIN patient_diagnosis_summary USING (patient_id)
FULL JOIN patient_medication_summary USING (patient_id)
FULL JOIN patient_genomics_summary USING (patient_id)
WHERE patient_id IS NOT NULL

SELECT patient_id, admission_date, discharge_date, site
FROM unify_patients
WHERE patient_id IS NOT NULL AND discharge_date < admission_date

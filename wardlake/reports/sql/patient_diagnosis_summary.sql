SELECT patient_id, count(DISTINCT diagnosis_id) AS diagnosis_count,
    count(*) FILTER (is_primary) AS primary_diagnosis_count,
    max(diagnosis_date) AS latest_diagnosis_date,
    string_agg(DISTINCT icd10_code, ' | ' ORDER BY icd10_code) FILTER (trim(icd10_code) != '')
        AS diagnosis_codes
FROM refine_diagnoses
GROUP BY patient_id

SELECT *
FROM (SELECT patient_id, lower(test_name) AS test, mean FROM patient_test_means)
PIVOT (max(mean) FOR test IN (
    'glucose_fasting', 'hba1c', 'total_cholesterol', 'creatinine', 'hemoglobin', 'tsh'))

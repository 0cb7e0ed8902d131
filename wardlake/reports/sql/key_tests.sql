SELECT unnest(['GLUCOSE_FASTING', 'HBA1C', 'TOTAL_CHOLESTEROL', 'CREATININE', 'HEMOGLOBIN', 'TSH'])
    AS test_name

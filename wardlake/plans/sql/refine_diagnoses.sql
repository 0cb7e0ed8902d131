SELECT * EXCLUDE (score)
FROM cleaned_diagnoses
QUALIFY row_number() OVER (PARTITION BY diagnosis_id ORDER BY score DESC, row_seq) = 1

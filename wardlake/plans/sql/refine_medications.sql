SELECT * EXCLUDE (score)
FROM cleaned_medications
QUALIFY row_number() OVER (PARTITION BY medication_id ORDER BY score DESC, row_seq) = 1

SELECT icd10_code, code_prefix,
    CASE WHEN icd10_code IS NULL THEN 'missing' WHEN code_prefix IS NULL THEN 'malformed'
        ELSE 'no_range' END AS reason,
    count(*) AS diagnosis_count, count(DISTINCT patient_id) AS patient_count
FROM diagnosis_chapter_mapping
WHERE chapter_name = 'Unmapped'
GROUP BY ALL

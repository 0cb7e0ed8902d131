SELECT patient_id, list(DISTINCT chapter_name ORDER BY chapter_name) AS chapter_names
FROM diagnosis_chapter_mapping
GROUP BY patient_id

WITH has AS (
    SELECT patient_id, chapter_name, count(*) OVER (PARTITION BY chapter_name) AS patients
    FROM diagnosis_chapter_mapping
    WHERE patient_id IS NOT NULL AND chapter_name != 'Unmapped'
    GROUP BY patient_id, chapter_name
)
SELECT a.chapter_name AS chapter_a, b.chapter_name AS chapter_b, count(*) AS patient_count,
    a.patients AS patients_a, b.patients AS patients_b,
    count(*) * (SELECT count(DISTINCT patient_id) FROM has) / (a.patients * b.patients) AS lift
FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.chapter_name < b.chapter_name
GROUP BY 1, 2, 4, 5

WITH members AS (
    SELECT *, count(patient_id) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT 'diabetes' AS cohort, patient_id FROM high_risk_diabetes
        UNION ALL SELECT 'oncology', patient_id FROM high_risk_oncology
    )
)
SELECT cohort, lower(medication_name) AS medication, count(*) AS prescription_count,
    count(DISTINCT patient_id) AS patient_count, patient_count / max(cohort_size) AS cohort_share
FROM members JOIN refine_medications USING (patient_id)
WHERE status = 'active' AND medication_name IS NOT NULL
GROUP BY 1, 2

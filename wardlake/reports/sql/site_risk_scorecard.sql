WITH findings AS (
    SELECT coalesce(site, 'Unknown') AS site,
        patient_id IN (SELECT patient_id FROM high_risk_diabetes) AS diabetes,
        patient_id IN (SELECT patient_id FROM high_risk_oncology) AS oncology,
        patient_id IN (SELECT patient_id FROM anomaly_age_out_of_bounds
            UNION SELECT patient_id FROM anomaly_discharge_before_admission) AS odd_record,
        patient_id IN (SELECT patient_id FROM anomaly_negative_lab_value
            UNION SELECT patient_id FROM anomaly_lab_outside_critical_bounds) AS odd_result
    FROM patient_ages
)
SELECT site, count(*) AS patient_count,
    count(*) FILTER (diabetes) AS diabetes_risk_count,
    count(*) FILTER (oncology) AS oncology_risk_count,
    count(*) FILTER (diabetes AND oncology) AS both_risks_count,
    count(*) FILTER (odd_record) AS record_anomaly_count,
    count(*) FILTER (odd_result) AS lab_anomaly_count
FROM findings
GROUP BY site

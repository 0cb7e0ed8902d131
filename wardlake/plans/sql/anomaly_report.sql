SELECT 'age_out_of_bounds' AS rule, count(*) AS record_count FROM anomaly_age_out_of_bounds
UNION ALL SELECT 'discharge_before_admission', count(*) FROM anomaly_discharge_before_admission
UNION ALL SELECT 'negative_lab_value', count(*) FROM anomaly_negative_lab_value
UNION ALL SELECT 'lab_outside_critical_bounds', count(*) FROM anomaly_lab_outside_critical_bounds
UNION ALL SELECT 'total_flagged_records', count(*) FROM (
    SELECT 'patient', patient_id FROM anomaly_age_out_of_bounds
    UNION SELECT 'patient', patient_id FROM anomaly_discharge_before_admission
    UNION SELECT 'result', lab_result_id FROM anomaly_negative_lab_value
    UNION SELECT 'result', lab_result_id FROM anomaly_lab_outside_critical_bounds
)

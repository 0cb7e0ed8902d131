SELECT lab_result_id, patient_id, test_name, test_value, test_unit, collection_date
FROM results_with_limits
WHERE is_critical

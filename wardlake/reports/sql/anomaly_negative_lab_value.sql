SELECT lab_result_id, patient_id, test_name, test_value, test_unit, collection_date
FROM refine_lab_results
WHERE test_value < 0

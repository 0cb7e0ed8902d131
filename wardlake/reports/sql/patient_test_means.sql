SELECT patient_id, test_name, avg(test_value) AS mean
FROM refine_lab_results JOIN key_tests USING (test_name)
WHERE patient_id IS NOT NULL AND test_value IS NOT NULL
GROUP BY ALL

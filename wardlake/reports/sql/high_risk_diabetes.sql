SELECT patient_id, list(DISTINCT test_name ORDER BY test_name) AS triggered_tests,
    max(test_value) AS max_observed_value
FROM results_with_limits
WHERE test_name IN ('GLUCOSE_FASTING', 'HBA1C') AND test_value > critical_high
GROUP BY patient_id

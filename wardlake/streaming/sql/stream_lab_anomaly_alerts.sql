WITH limits AS (
    SELECT upper(test_name) AS test_name, arg_max(critical_low, row_seq) AS low,
        arg_max(critical_high, row_seq) AS high
    FROM lab_test_ranges
    GROUP BY 1
), alerts AS (
    SELECT 'negative_lab_value' AS rule, * FROM cleaned_lab_results WHERE test_value < 0
    UNION ALL BY NAME
    SELECT 'lab_outside_critical_bounds' AS rule, *
    FROM cleaned_lab_results JOIN limits USING (test_name)
    WHERE test_value < low OR test_value > high
)
SELECT row_seq, rule, lab_result_id, patient_id, test_name, test_value, test_unit, collection_date,
    received_at
FROM alerts

SELECT *, coalesce(test_value < critical_low OR test_value > critical_high, false) AS is_critical,
    CASE WHEN NOT is_critical THEN test_value END AS valid_value
FROM refine_lab_results LEFT JOIN (
    SELECT upper(test_name) AS test_name, * EXCLUDE (test_name, row_seq)
    FROM lab_test_ranges
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY upper(test_name))
) USING (test_name)

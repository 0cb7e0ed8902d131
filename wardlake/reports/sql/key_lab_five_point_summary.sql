SELECT test_name, percentile_10, (percentile_10 + median) / 2 AS lower_midpoint, median,
    (median + percentile_90) / 2 AS upper_midpoint, percentile_90
FROM lab_statistics JOIN key_tests USING (test_name)

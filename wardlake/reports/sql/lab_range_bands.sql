SELECT test_name,
    CASE WHEN critical_low IS NULL THEN 'no_range'
        WHEN test_value < critical_low THEN 'critical_low'
        WHEN test_value > critical_high THEN 'critical_high'
        WHEN test_value < normal_low THEN 'low'
        WHEN test_value > normal_high THEN 'high'
        ELSE 'normal' END AS band,
    count(*) AS result_count, count(*) FILTER (lower(test_unit) != lower(unit)) AS other_unit_count
FROM results_with_limits
WHERE test_name IS NOT NULL AND test_value IS NOT NULL
GROUP BY ALL

SELECT test_name, count(mean) AS patient_count,
    CASE WHEN count(DISTINCT age_years) > 1 THEN regr_slope(mean, age_years) END AS slope,
    CASE WHEN count(DISTINCT age_years) > 1 THEN regr_intercept(mean, age_years) END AS intercept,
    CASE WHEN count(DISTINCT age_years) > 1 AND count(DISTINCT mean) > 1
        THEN regr_r2(mean, age_years) END AS r_squared
FROM key_tests LEFT JOIN (
    FROM patient_test_means JOIN patient_ages USING (patient_id) WHERE age_years BETWEEN 0 AND 120
) USING (test_name)
GROUP BY test_name

WITH points AS (
    SELECT patient_id, test_name AS variable, mean AS x
    FROM patient_test_means JOIN patient_ages USING (patient_id)
    UNION SELECT patient_id, 'AGE_YEARS', age_years
    FROM patient_test_means JOIN patient_ages USING (patient_id)
    WHERE age_years IS NOT NULL
), observed AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS pair_count,
        CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 THEN corr(a.x, b.x) END
            AS correlation
    FROM points a JOIN points b USING (patient_id)
    GROUP BY ALL
), matrix AS (
    SELECT variable_a, unnest(names) AS variable_b
    FROM (
        SELECT unnest(names) AS variable_a, names
        FROM (SELECT list(test_name) || ['AGE_YEARS'] AS names FROM key_tests)
    )
)
SELECT variable_a, variable_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM matrix LEFT JOIN observed USING (variable_a, variable_b)

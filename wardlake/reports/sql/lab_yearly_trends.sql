WITH years AS (
    SELECT test_name, collection_year, count(*) AS row_count, count(valid_value) AS valid_row_count,
        count(DISTINCT patient_id) AS patient_count, avg(valid_value) AS mean,
        median(valid_value) AS median
    FROM results_with_limits
    WHERE test_name IS NOT NULL AND test_value IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, earlier.mean AS previous_year_mean
FROM years y LEFT JOIN years earlier ON earlier.test_name = y.test_name
    AND try_cast(earlier.collection_year AS INT) = try_cast(y.collection_year AS INT) - 1

SELECT test_name, count(test_value) AS row_count, count(valid_value) AS valid_row_count,
    count(*) FILTER (is_critical) AS excluded_row_count,
    round(avg(valid_value), 4) AS mean,
    round(median(valid_value), 4) AS median,
    round(coalesce(stddev_samp(valid_value), 0), 4) AS std_dev,
    round(quantile_cont(valid_value, 0.1), 4) AS percentile_10,
    round(quantile_cont(valid_value, 0.9), 4) AS percentile_90
FROM results_with_limits
WHERE test_name IS NOT NULL
GROUP BY test_name
HAVING valid_row_count > 0

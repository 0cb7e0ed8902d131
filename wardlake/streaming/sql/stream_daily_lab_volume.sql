SELECT collection_date::DATE AS collection_day, test_name, count(*) AS result_count,
    count(*) FILTER (epoch(received_at) - epoch(collection_date) > 168 * 3600) AS late_count
FROM cleaned_lab_results
WHERE collection_date IS NOT NULL AND test_name IS NOT NULL
GROUP BY ALL

SELECT patient_id, count(DISTINCT lab_result_id) AS lab_result_count,
    count(DISTINCT test_name) AS distinct_lab_tests, avg(test_value) AS avg_lab_value,
    max(collection_date) AS latest_lab_date,
    string_agg(DISTINCT site, ' | ' ORDER BY site) FILTER (trim(site) != '') AS lab_sites
FROM refine_lab_results
GROUP BY patient_id

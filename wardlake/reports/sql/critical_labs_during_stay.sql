SELECT p.patient_id, admission_date, discharge_date, count(row_seq) AS result_count,
    count(*) FILTER (is_critical) AS critical_count,
    min(collection_date) FILTER (is_critical) AS first_critical_date
FROM unify_patients p LEFT JOIN results_with_limits r ON r.patient_id = p.patient_id
    AND collection_date::DATE BETWEEN admission_date::DATE AND discharge_date::DATE
WHERE p.patient_id IS NOT NULL AND discharge_date >= admission_date
GROUP BY ALL

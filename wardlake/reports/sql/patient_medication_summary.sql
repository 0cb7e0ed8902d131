SELECT patient_id, count(DISTINCT medication_id) AS medication_count,
    count(*) FILTER (status = 'active') AS active_medication_count,
    max(start_date) AS latest_medication_start_date,
    string_agg(DISTINCT medication_name, ' | ' ORDER BY medication_name)
        FILTER (trim(medication_name) != '') AS medications
FROM refine_medications
GROUP BY patient_id

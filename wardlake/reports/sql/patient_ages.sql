SELECT patient_id, date_of_birth, sex, site,
    floor((epoch(TIMESTAMP '2026-04-01') - epoch(date_of_birth)) / 86400)::BIGINT AS age_days,
    age_days / 365.25::DOUBLE AS age_years
FROM unify_patients
WHERE patient_id IS NOT NULL

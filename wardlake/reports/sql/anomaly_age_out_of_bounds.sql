SELECT patient_id, date_of_birth, age_years, site
FROM patient_ages
WHERE age_years < 0 OR age_years > 120

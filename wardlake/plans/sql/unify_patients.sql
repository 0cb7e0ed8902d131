SELECT *
FROM (FROM refine_alpha_patients UNION ALL FROM refine_beta_patients)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY
    list_count([first_name, last_name, site])
    + list_count([date_of_birth, admission_date, discharge_date]) DESC, source_dataset) = 1

SELECT text['patient_id'] AS patient_id,
    text['first_name'] AS first_name,
    text['last_name'] AS last_name,
    moment['date_of_birth'] AS date_of_birth,
    CASE WHEN text['sex'] IN ('M', 'F') THEN text['sex'] ELSE 'U' END AS sex,
    coalesce(text['blood_group'], 'Unknown') AS blood_group,
    moment['admission_dt'] AS admission_date,
    moment['discharge_dt'] AS discharge_date,
    coalesce(text['contact_phone'], 'Not Available') AS contact_phone,
    coalesce(text['contact_email'], 'Not Available') AS contact_email,
    text['site'] AS site,
    dataset AS source_dataset
FROM parsed_rows
WHERE dataset = 'site_alpha_patients'
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY
    list_count([first_name, last_name, site])
    + list_count([date_of_birth, admission_date, discharge_date]) DESC, row_seq) = 1

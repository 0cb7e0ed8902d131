SELECT text['patientid'] AS patient_id,
    text['name.given'] AS first_name,
    text['name.family'] AS last_name,
    moment['birthdate'] AS date_of_birth,
    CASE lower(text['gender']) WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' ELSE 'U' END AS sex,
    coalesce(text['bloodtype'], 'Unknown') AS blood_group,
    moment['encounter.admissiondate'] AS admission_date,
    moment['encounter.dischargedate'] AS discharge_date,
    coalesce(text['contact.phone'], 'Not Available') AS contact_phone,
    coalesce(text['contact.email'], 'Not Available') AS contact_email,
    text['encounter.facility'] AS site,
    dataset AS source_dataset
FROM parsed_rows
WHERE dataset = 'site_beta_patients'
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY
    list_count([first_name, last_name, site])
    + list_count([date_of_birth, admission_date, discharge_date]) DESC, row_seq) = 1

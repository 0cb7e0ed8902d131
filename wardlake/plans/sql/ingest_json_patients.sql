WITH records AS (
    SELECT file_path, unnest(json_extract(document, '$[*]')) AS r,
        unnest(range(json_array_length(document)::BIGINT)) + 1 AS record_no
    FROM file_versions
    WHERE is_current AND regexp_full_match(file_path, '[^/]*/site_beta_patients\.(?i:json)')
)
SELECT file_path, record_no,
    r ->> '$.patientID' AS patient_id,
    r ->> '$.name.given' AS first_name,
    r ->> '$.name.family' AS last_name,
    r ->> '$.birthDate' AS date_of_birth,
    r ->> '$.gender' AS sex,
    r ->> '$.bloodType' AS blood_group,
    r ->> '$.encounter.admissionDate' AS admission_date,
    r ->> '$.encounter.dischargeDate' AS discharge_date,
    r ->> '$.contact.phone' AS contact_phone,
    r ->> '$.contact.email' AS contact_email,
    r ->> '$.encounter.facility' AS site
FROM records

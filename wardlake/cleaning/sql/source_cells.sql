-- Every cell of the seven sources in long form. copies counts a row's replays.
WITH wide AS (
    SELECT 'site_alpha_patients' AS dataset, row_seq, received_at, to_json(t) AS cells
    FROM site_alpha_patients t
    UNION ALL SELECT 'site_gamma_lab_results', row_seq, received_at, to_json(t)
    FROM site_gamma_lab_results t
    UNION ALL SELECT 'diagnoses_icd10', row_seq, received_at, to_json(t) FROM diagnoses_icd10 t
    UNION ALL SELECT 'medications_log', row_seq, received_at, to_json(t) FROM medications_log t
    UNION ALL SELECT 'genomics_variants', row_seq, received_at, to_json(t) FROM genomics_variants t
    UNION ALL SELECT 'clinical_notes_metadata', row_seq, received_at, to_json(t)
    FROM clinical_notes_metadata t
    UNION ALL SELECT 'site_beta_patients', row_seq, received_at, json_object(
        'patientid', patientid, 'name.given', name.given, 'name.family', name.family,
        'birthdate', birthdate, 'gender', gender, 'bloodtype', bloodtype,
        'encounter.admissiondate', encounter.admissiondate,
        'encounter.dischargedate', encounter.dischargedate,
        'encounter.facility', encounter.facility,
        'contact.phone', contact.phone, 'contact.email', contact.email)
    FROM site_beta_patients
), named AS (
    SELECT *, unnest(json_keys(cells)) AS col FROM (SELECT *, count(*) AS copies FROM wide GROUP BY ALL)
)
SELECT dataset, row_seq, received_at, copies, col, cells ->> ('/' || col) AS raw
FROM named
WHERE col NOT IN ('row_seq', 'received_at')

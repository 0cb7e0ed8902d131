WITH RECURSIVE contacts AS (
    SELECT patient_id, date_of_birth::DATE AS born, unnest(['phone', 'email']) AS kind,
        unnest([nullif(contact_phone, 'Not Available'),
            lower(nullif(contact_email, 'Not Available'))]) AS contact
    FROM unify_patients
    WHERE patient_id IS NOT NULL
), links AS (
    SELECT a.patient_id AS here, b.patient_id AS there
    FROM contacts a JOIN contacts b USING (born, kind, contact)
), reach (patient_id, reached) AS (
    SELECT patient_id, patient_id FROM contacts
    UNION SELECT patient_id, there FROM reach JOIN links ON here = reached
)
SELECT patient_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL

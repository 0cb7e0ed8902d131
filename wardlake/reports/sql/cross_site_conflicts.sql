WITH known AS (
    SELECT patient_id, source_dataset,
        ['first_name', 'last_name', 'date_of_birth', 'sex', 'blood_group', 'contact_phone',
            'contact_email'] AS names,
        [first_name, last_name, date_of_birth::VARCHAR, nullif(sex, 'U'),
            nullif(blood_group, 'Unknown'), nullif(contact_phone, 'Not Available'),
            nullif(contact_email, 'Not Available')] AS facts
    FROM (FROM refine_alpha_patients UNION ALL FROM refine_beta_patients)
)
SELECT kept.patient_id, kept.source_dataset AS kept_source,
    list_filter(kept.names, lambda name, i: kept.facts[i] != lost.facts[i]) AS conflicting_fields,
    list_filter(kept.names, lambda name, i: kept.facts[i] IS NULL AND lost.facts[i] IS NOT NULL)
        AS lost_fields
FROM unify_patients
JOIN known kept USING (patient_id, source_dataset)
JOIN known lost ON lost.patient_id = kept.patient_id AND lost.source_dataset != kept.source_dataset

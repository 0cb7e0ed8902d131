WITH needs (dataset, required) AS (VALUES
    ('site_alpha_patients', ['patient_id', 'first_name', 'last_name', 'date_of_birth', 'sex',
        'blood_group', 'admission_dt', 'discharge_dt', 'contact_phone', 'contact_email', 'site']),
    ('site_beta_patients', ['patientID', 'name', 'birthDate', 'gender', 'bloodType', 'encounter',
        'contact']),
    ('site_gamma_lab_results', ['lab_result_id', 'patient_ref', 'site_name', 'test_name',
        'test_value', 'test_unit', 'collection_date', 'ordering_physician']),
    ('diagnoses_icd10', ['diagnosis_id', 'patient_id', 'icd10_code', 'diagnosis_date',
        'is_primary', 'severity', 'status', 'notes']),
    ('medications_log', ['medication_id', 'patient_id', 'medication_name', 'route', 'frequency',
        'start_date', 'end_date', 'status']),
    ('genomics_variants', ['variant_id', 'patient_ref', 'gene', 'chromosome', 'position',
        'ref_allele', 'alt_allele', 'variant_type', 'allele_frequency', 'read_depth',
        'clinical_significance', 'sample_date']),
    ('clinical_notes_metadata', ['note_id', 'note_date', 'is_addendum'])
)
SELECT file_path, dataset,
    CASE WHEN column_names IS NULL THEN 'unreadable'
        WHEN list_has_all(column_names, required) THEN 'ok' ELSE 'missing_columns' END AS status,
    CASE WHEN column_names IS NOT NULL THEN list_sort(
        list_filter(required, lambda name: NOT list_contains(column_names, name)))
    END AS missing_columns,
    list_filter(column_names, lambda name: NOT list_contains(required, name)) AS other_columns
FROM discover_source_files JOIN needs USING (dataset) JOIN file_layouts USING (file_path)
WHERE is_current

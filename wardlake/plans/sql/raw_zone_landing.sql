WITH landed (dataset, row_count, column_count) AS (
    SELECT 'site_alpha_patients', count(*), 13 FROM site_alpha_patients
    UNION ALL SELECT 'site_beta_patients', count(*), 9 FROM site_beta_patients
    UNION ALL SELECT 'site_gamma_lab_results', count(*), 10 FROM site_gamma_lab_results
    UNION ALL SELECT 'diagnoses_icd10', count(*), 10 FROM diagnoses_icd10
    UNION ALL SELECT 'medications_log', count(*), 11 FROM medications_log
    UNION ALL SELECT 'genomics_variants', count(*), 14 FROM genomics_variants
    UNION ALL SELECT 'clinical_notes_metadata', count(*), 10 FROM clinical_notes_metadata
    UNION ALL SELECT 'lab_test_ranges', count(*), 7 FROM lab_test_ranges
    UNION ALL SELECT 'gene_reference', count(*), 4 FROM gene_reference
    UNION ALL SELECT 'icd10_chapters', count(*), 3 FROM icd10_chapters
)
SELECT *, true AS written_first_run, false AS written_second_run FROM landed

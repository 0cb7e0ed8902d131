WITH outputs (dataset, id_column, rows_out) AS (
    SELECT 'site_alpha_patients', 'patient_id', count(*) FROM refine_alpha_patients
    UNION ALL SELECT 'site_beta_patients', 'patientid', count(*) FROM refine_beta_patients
    UNION ALL SELECT 'site_gamma_lab_results', 'lab_result_id', count(*) FROM refine_lab_results
    UNION ALL SELECT 'diagnoses_icd10', 'diagnosis_id', count(*) FROM refine_diagnoses
    UNION ALL SELECT 'medications_log', 'medication_id', count(*) FROM refine_medications
    UNION ALL SELECT 'genomics_variants', 'variant_id', count(*) FROM refine_genomics_variants
    UNION ALL SELECT 'clinical_notes_metadata', 'note_id', count(*) FROM refine_clinical_notes
), audits AS (
    SELECT dataset, rows_out,
        coalesce(sum(copies) FILTER (col = id_column), 0) AS rows_in,
        count(DISTINCT [text]) FILTER (col = id_column) AS ids,
        coalesce(sum(copies) FILTER (is_null), 0) AS null_cells,
        coalesce(sum(copies) FILTER (fixed), 0) AS encoding_fixes
    FROM outputs LEFT JOIN parsed_cells USING (dataset)
    GROUP BY ALL
)
SELECT coalesce(dataset, 'total') AS dataset,
    sum(rows_in)::BIGINT AS rows_in,
    sum(rows_out)::BIGINT AS rows_out,
    sum(rows_in - ids)::BIGINT AS duplicates,
    sum(null_cells)::BIGINT AS null_cells,
    sum(encoding_fixes)::BIGINT AS encoding_fixes
FROM audits
GROUP BY ROLLUP (dataset)

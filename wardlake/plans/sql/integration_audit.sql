SELECT 'patients' AS dataset,
    (SELECT count(*) FROM refine_alpha_patients)
        + (SELECT count(*) FROM refine_beta_patients) AS rows_in,
    count(*) AS rows_out,
    (SELECT count(*) FROM refine_alpha_patients a JOIN refine_beta_patients b
        ON a.patient_id IS NOT DISTINCT FROM b.patient_id) AS duplicates,
    coalesce(sum(12 - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells,
    0::BIGINT AS encoding_fixes,
    NULL::BIGINT AS patients_without_demographics
FROM (SELECT COLUMNS(*)::VARCHAR FROM unify_patients)
UNION ALL
SELECT 'patient_master', count(*), count(*), 0,
    coalesce(sum(30 - list_count([*COLUMNS(*)])), 0)::BIGINT, 0,
    count(*) FILTER (has_patient_demographics = 'false')
FROM (SELECT COLUMNS(*)::VARCHAR FROM patient_master)

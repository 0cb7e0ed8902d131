WITH candidates AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS drop_name, file_path, file_format,
        left(split_part(file_path, '/', 2), -1 - len(file_format)) AS dataset
    FROM file_versions
    WHERE len(string_split(file_path, '/')) = 2 AND file_format != '' AND dataset != ''
)
SELECT drop_name, dataset, file_path, file_format,
    count(*) OVER same_stem AS candidate_count,
    dataset IN ('site_alpha_patients', 'site_beta_patients', 'site_gamma_lab_results',
        'diagnoses_icd10', 'medications_log', 'genomics_variants', 'clinical_notes_metadata'
    ) AS is_expected
FROM candidates
WINDOW same_stem AS (PARTITION BY drop_name, dataset)
QUALIFY file_path = max(file_path) OVER same_stem

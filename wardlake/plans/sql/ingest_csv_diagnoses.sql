WITH records AS (
    SELECT file_path, csv[1] AS header, unnest(csv) AS fields, unnest(range(len(csv))) AS record_no
    FROM file_versions
    WHERE is_current AND regexp_full_match(file_path, '[^/]*/diagnoses_icd10\.(?i:csv)')
), picked AS (
    SELECT *,
        ['diagnosis_id', 'patient_id', 'icd10_code', 'diagnosis_date', 'is_primary', 'severity',
            'status', 'notes'] AS names,
        list_transform(
            list_transform(names, lambda name: fields[list_position(header, name)]),
            lambda cell: CASE WHEN cell NOT IN ('', '#N/A', '<NA>', '-nan') THEN cell END) AS cells
    FROM records
)
SELECT file_path, record_no, cells[1] AS diagnosis_id, cells[2] AS patient_id,
    cells[3] AS icd10_code, cells[4] AS diagnosis_date, cells[5] AS is_primary,
    cells[6] AS severity, cells[7] AS status, cells[8] AS notes
FROM picked
WHERE record_no > 0 AND len(fields) <= len(header) AND list_has_all(header, names)

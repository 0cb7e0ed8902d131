WITH ranges AS (
    SELECT chapter_name, row_seq, list_transform(
        string_split(code_range, '-'),
        lambda code: nullif(regexp_extract(
            regexp_replace(upper(code), '[^A-Z0-9]', '', 'g'), '^[A-Z]\d\d'), '')) AS ends
    FROM icd10_chapters
), coded AS (
    SELECT diagnosis_id, patient_id, icd10_code, nullif(regexp_extract(
        regexp_replace(upper(icd10_code), '[^A-Z0-9]', '', 'g'), '^[A-Z]\d\d'), '') AS code_prefix
    FROM refine_diagnoses
)
SELECT coded.*, coalesce(arg_max(chapter_name, row_seq), 'Unmapped') AS chapter_name
FROM coded LEFT JOIN ranges ON len(ends) = 2 AND code_prefix BETWEEN ends[1] AND ends[2]
GROUP BY ALL

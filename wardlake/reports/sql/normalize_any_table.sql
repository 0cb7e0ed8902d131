WITH wide AS (
    SELECT row_seq,
        any_value(text) FILTER (col = 'lab_result_id') AS lab_result_id,
        any_value(text) FILTER (col = 'patient_ref') AS patient_ref,
        any_value(text) FILTER (col = 'site_name') AS site_name,
        any_value(text) FILTER (col = 'test_name') AS test_name,
        any_value(text) FILTER (col = 'test_value') AS test_value,
        any_value(text) FILTER (col = 'test_unit') AS test_unit,
        any_value(text) FILTER (col = 'collection_date') AS collection_date,
        any_value(text) FILTER (col = 'ordering_physician') AS ordering_physician,
        count(*) FILTER (fixed) AS encoding_fixes
    FROM source_cells LEFT JOIN normalized_texts USING (raw)
    WHERE dataset = 'site_gamma_lab_results'
    GROUP BY row_seq
)
SELECT wide.* EXCLUDE (row_seq) FROM wide JOIN site_gamma_lab_results USING (row_seq)

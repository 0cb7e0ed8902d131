SELECT * EXCLUDE (copies, score)
FROM cleaned_lab_results
QUALIFY row_number() OVER (PARTITION BY lab_result_id ORDER BY score DESC, row_seq) = 1

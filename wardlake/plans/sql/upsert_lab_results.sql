WITH earlier AS (
    SELECT lab_result_id, row_seq
    FROM cleaned_lab_results
    WHERE received_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY lab_result_id ORDER BY score DESC, row_seq) = 1
)
SELECT r.*, CASE WHEN e.row_seq IS NULL THEN 'inserted'
    WHEN e.row_seq != r.row_seq THEN 'updated' ELSE 'unchanged' END AS change_type
FROM refine_lab_results r LEFT JOIN earlier e ON r.lab_result_id IS NOT DISTINCT FROM e.lab_result_id

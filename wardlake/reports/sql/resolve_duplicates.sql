WITH scored AS (
    SELECT *, score = max(score) OVER (PARTITION BY lab_result_id) AS is_best
    FROM cleaned_lab_results
)
SELECT lab_result_id, (sum(copies) - 1)::BIGINT AS removed_count, max(score) AS kept_score,
    min(row_seq) FILTER (is_best) AS kept_row_seq,
    CASE WHEN count(*) = 1 THEN 'replay' WHEN count(*) FILTER (is_best) > 1 THEN 'input_order'
        ELSE 'completeness' END AS decided_by
FROM scored
GROUP BY lab_result_id
HAVING sum(copies) > 1

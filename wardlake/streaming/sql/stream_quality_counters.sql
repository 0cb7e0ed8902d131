WITH per_row AS (
    SELECT dataset, row_seq, received_at::DATE AS received_date, copies,
        count(*) FILTER (is_null) AS empty, count(*) FILTER (fixed) AS fixes
    FROM parsed_cells
    GROUP BY ALL
)
SELECT dataset, received_date, sum(copies)::BIGINT AS rows_in,
    sum(copies * empty)::BIGINT AS null_cells, sum(copies * fixes)::BIGINT AS encoding_fixes
FROM per_row
GROUP BY ALL

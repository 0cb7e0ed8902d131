SELECT *
FROM refine_lab_results
WHERE collection_date >= TIMESTAMP '2024-01-01' AND collection_date < TIMESTAMP '2025-01-01'

SELECT cancer, count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT variant_id) AS variant_count, list(DISTINCT gene ORDER BY gene) AS genes
FROM risk_variant_cancers
WHERE cancer IS NOT NULL
GROUP BY cancer

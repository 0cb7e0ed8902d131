SELECT patient_id, list(DISTINCT gene ORDER BY gene) AS pathogenic_genes,
    count(DISTINCT variant_id) AS variant_count,
    list_sort(list_distinct(list(cancer))) AS associated_cancers
FROM risk_variant_cancers
GROUP BY patient_id

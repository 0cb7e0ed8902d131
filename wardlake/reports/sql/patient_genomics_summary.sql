SELECT patient_id, count(DISTINCT variant_id) AS reliable_variant_count,
    count(*) FILTER (clinical_significance IN ('Pathogenic', 'Likely Pathogenic'))
        AS pathogenic_variant_count,
    max(sample_date) AS latest_genomics_sample_date,
    string_agg(DISTINCT gene, ' | ' ORDER BY gene) FILTER (trim(gene) != '') AS genes_detected
FROM refine_genomics_variants
GROUP BY patient_id

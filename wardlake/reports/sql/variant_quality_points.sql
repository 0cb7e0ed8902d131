SELECT variant_id, read_depth, allele_frequency,
    clinical_significance ILIKE '%pathogenic%' AS is_pathogenic
FROM refine_genomics_variants

-- One row per pathogenic call in a tracked gene and cancer, and one more without a cancer.
SELECT variant_id, patient_id, gene, unnest(list_append(associated_cancers, NULL)) AS cancer
FROM refine_genomics_variants JOIN gene_reference USING (gene)
WHERE clinical_significance IN ('Pathogenic', 'Likely Pathogenic')

SELECT variant_id, patient_id, row_seq,
    list_filter(
        ['patient_id', 'gene', 'chromosome', 'position', 'ref_allele', 'alt_allele',
            'variant_type', 'sample_date'],
        lambda name: (to_json(v) ->> name) IS NULL) AS missing_fields,
    coalesce(read_depth < 30, true) AS bad_depth,
    coalesce(allele_frequency < 0.05 OR allele_frequency > 0.95, true) AS bad_frequency,
    coalesce(NOT on_chromosome, false) AS bad_chromosome
FROM surviving_variants v
WHERE NOT reliable

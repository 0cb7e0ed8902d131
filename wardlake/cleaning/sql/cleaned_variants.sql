-- Every delivered version of every variant call, cleaned, scored and judged.
SELECT text['variant_id'] AS variant_id,
    text['patient_ref'] AS patient_id,
    text['gene'] AS gene,
    text['chromosome'] AS chromosome,
    text['position']::BIGINT AS position,
    text['ref_allele'] AS ref_allele,
    text['alt_allele'] AS alt_allele,
    text['variant_type'] AS variant_type,
    number['allele_frequency'] AS allele_frequency,
    number['read_depth'] AS read_depth,
    coalesce(text['clinical_significance'], 'Unknown') AS clinical_significance,
    moment['sample_date'] AS sample_date,
    row_seq,
    received_at,
    list_count([patient_id, gene, chromosome, position::VARCHAR, ref_allele, alt_allele,
        variant_type, sample_date::VARCHAR]) AS annotations,
    annotations + list_count([allele_frequency, read_depth]) AS score,
    regexp_full_match(chromosome, 'chr([1-9]|1\d|2[012]|X|Y|M)') AS on_chromosome,
    coalesce(annotations = 8 AND on_chromosome AND read_depth >= 30
        AND allele_frequency BETWEEN 0.05 AND 0.95, false) AS reliable
FROM parsed_rows
WHERE dataset = 'genomics_variants'

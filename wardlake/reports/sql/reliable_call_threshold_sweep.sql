WITH settings AS (
    SELECT unnest([10, 20, 30, 50, 100]) AS min_depth,
        low::DOUBLE AS min_frequency, high::DOUBLE AS max_frequency
    FROM (VALUES (0.02, 0.98), (0.05, 0.95), (0.1, 0.9)) bands (low, high)
), calls AS (
    SELECT *, clinical_significance IN ('Pathogenic', 'Likely Pathogenic') AS pathogenic,
        gene IN (SELECT gene FROM gene_reference) AS tracked
    FROM surviving_variants
    WHERE annotations = 8 AND on_chromosome
)
SELECT settings.*, count(row_seq) AS reliable_count,
    count(*) FILTER (pathogenic) AS pathogenic_count,
    count(DISTINCT patient_id) FILTER (pathogenic AND tracked) AS risk_patient_count
FROM settings LEFT JOIN calls
    ON read_depth >= min_depth AND allele_frequency BETWEEN min_frequency AND max_frequency
GROUP BY ALL

SELECT *
FROM cleaned_variants
QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY score DESC, row_seq) = 1

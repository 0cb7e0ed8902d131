SELECT * EXCLUDE (annotations, score, on_chromosome, reliable)
FROM surviving_variants
WHERE reliable

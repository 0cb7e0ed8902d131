WITH cells AS (
    SELECT *, raw IS NOT NULL AND text IS NULL
        AND col NOT IN ('allele_frequency', 'read_depth') AS is_null_word
    FROM parsed_cells
)
SELECT dataset, col AS column_name,
    sum(copies)::BIGINT AS row_count,
    sum(copies * (raw IS NULL)::INT)::BIGINT AS raw_nulls,
    sum(copies * is_null_word::INT)::BIGINT AS null_words,
    sum(copies * (is_null AND raw IS NOT NULL AND NOT is_null_word)::INT)::BIGINT AS unparsed,
    sum(copies * fixed::INT)::BIGINT AS encoding_fixes
FROM cells
GROUP BY ALL

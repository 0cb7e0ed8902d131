-- Every source cell with its normalized text and its reading as a date, flag or number.
WITH cells AS (
    SELECT c.*, text, coalesce(fixed, false) AS fixed, CASE
        WHEN col LIKE '%date%' OR col IN ('admission_dt', 'discharge_dt') THEN 'date'
        WHEN col IN ('is_primary', 'is_addendum') THEN 'flag'
        WHEN col IN ('test_value', 'allele_frequency', 'read_depth') THEN 'number'
        ELSE 'text' END AS kind
    FROM source_cells c LEFT JOIN normalized_texts USING (raw)
), readings AS (
    SELECT *,
        CASE WHEN kind != 'date' THEN NULL
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
            WHEN regexp_full_match(text, '\d\d-\d\d-\d{4}') AND col LIKE 'encounter.%'
                THEN try_strptime(text, '%d-%m-%Y')
            WHEN regexp_full_match(text, '\d\d-\d\d-\d{4}') THEN try_strptime(text, '%m-%d-%Y')
            WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
            WHEN regexp_full_match(text, '\w+ \d\d?, \d{4}') THEN try_strptime(text, '%B %d, %Y')
            WHEN regexp_full_match(text, '\d{4}(-\d\d-|/\d\d/)\d\d'
                    || '([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_strptime(
                    translate(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', ''), '/T', '- ')[:26],
                    ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
        END AS any_moment,
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(text AS DOUBLE) END AS any_number
    FROM cells
)
SELECT * EXCLUDE (any_moment, any_number),
    CASE WHEN col = 'sample_date' THEN try_cast(raw AS TIMESTAMP)::DATE::TIMESTAMP
        WHEN year(any_moment) BETWEEN 1678 AND 2261 THEN any_moment END AS moment,
    CASE WHEN isfinite(any_number) THEN any_number END AS number,
    CASE WHEN lower(text) IN ('y', 'yes', 'true', '1') THEN true
        WHEN lower(text) IN ('n', 'no', 'false', '0') THEN false END AS flag,
    CASE kind WHEN 'date' THEN moment IS NULL WHEN 'flag' THEN flag IS NULL
        WHEN 'number' THEN number IS NULL ELSE text IS NULL END AS is_null
FROM readings

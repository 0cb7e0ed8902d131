-- Each version of each delivered file, with its CSV records as lists of fields.
SELECT *,
    row_seq = min(row_seq) OVER (PARTITION BY file_path) AS is_landed,
    row_seq = max(row_seq) OVER (PARTITION BY file_path) AS is_current,
    lower(regexp_extract(file_path, '(?i)\.(csv|json|parquet)$', 1)) AS file_format,
    CASE WHEN file_format = 'json' AND json_valid(content) THEN content END AS document,
    CASE WHEN file_format = 'csv' THEN list_transform(
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '(?:"[^"]*"|[^",])*,'),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"')
                ELSE left(field, -1) END))
    END AS csv
FROM (SELECT DISTINCT * FROM source_files)

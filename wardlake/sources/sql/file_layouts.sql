-- The record count and column names of each version of each data file.
SELECT *,
    CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN 'OBJECT' THEN json_extract(document, '$.*') END AS items,
    CASE WHEN len(csv) > 0 THEN len(csv) - 1 ELSE len(items) END AS record_count,
    list_sort(list_distinct(coalesce(
        csv[1], flatten(list_transform(items, lambda item: json_keys(item)))))) AS column_names
FROM file_versions
WHERE file_format != '' AND NOT regexp_matches(file_path, '(^|/)manifest\.json$')

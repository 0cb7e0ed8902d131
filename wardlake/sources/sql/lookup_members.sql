-- The members of each drop's current lookup documents, in document order.
SELECT file_path, unnest(json_keys(document)) AS name, unnest(json_extract(document, '$.*')) AS entry,
    unnest(range(len(json_keys(document)))) AS place
FROM file_versions
WHERE is_current AND regexp_full_match(file_path, '[^/]*/reference/[^/]*')

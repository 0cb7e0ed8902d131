SELECT file_path, file_format, strlen(content) AS byte_count, sha256(content) AS sha256,
    record_count, column_names
FROM file_layouts
WHERE is_landed

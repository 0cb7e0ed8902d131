SELECT file_path, row_seq, received_at, strlen(content) AS byte_count, sha256(content) AS sha256
FROM file_versions
WHERE is_landed AND file_format != ''

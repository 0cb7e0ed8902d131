SELECT file_path,
    (SELECT count(*) FROM file_versions v WHERE v.file_path = l.file_path) AS version_count,
    sha256(l.content) AS landed_sha256, sha256(c.content) AS current_sha256,
    l.received_at AS landed_at, c.received_at AS current_at
FROM file_layouts l JOIN file_versions c USING (file_path)
WHERE l.is_landed AND c.is_current AND l.content != c.content

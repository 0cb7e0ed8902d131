SELECT file_path, name AS gene, entry ->> 'full_name' AS full_name,
    entry ->> '$.associated_cancers[*]' AS associated_cancers, entry ->> 'chromosome' AS chromosome
FROM lookup_members
WHERE ends_with(file_path, '/gene_reference.json')
QUALIFY place = max(place) OVER (PARTITION BY file_path, gene)

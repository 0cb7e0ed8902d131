-- DuckDB maps case letter by letter, which misses that the upper case of ß is SS.
SELECT file_path, upper(replace(name, 'ß', 'ss')) AS test_name, entry ->> 'unit' AS unit,
    (entry ->> 'normal_low')::DOUBLE AS normal_low,
    (entry ->> 'normal_high')::DOUBLE AS normal_high,
    (entry ->> 'critical_low')::DOUBLE AS critical_low,
    (entry ->> 'critical_high')::DOUBLE AS critical_high
FROM lookup_members
WHERE ends_with(file_path, '/lab_test_ranges.json')
QUALIFY place = max(place) OVER (PARTITION BY file_path, test_name)

SELECT col AS column_name, row_seq, text AS clean_value, fixed AS encoding_fixed
FROM parsed_cells
WHERE col IN ('first_name', 'last_name', 'notes')

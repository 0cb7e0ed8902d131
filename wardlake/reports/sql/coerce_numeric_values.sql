SELECT col AS column_name, row_seq, number AS numeric_value FROM parsed_cells WHERE kind = 'number'

SELECT col AS column_name, row_seq, raw AS raw_value, flag FROM parsed_cells WHERE kind = 'flag'

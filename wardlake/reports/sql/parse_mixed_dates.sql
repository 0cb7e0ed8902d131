SELECT replace(col, 'encounter.', '') AS column_name, row_seq, moment AS parsed
FROM parsed_cells
WHERE col IN ('birthdate', 'encounter.admissiondate', 'diagnosis_date')

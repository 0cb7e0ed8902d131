-- One row per delivered row, with its cells in maps by column name.
SELECT dataset, row_seq, received_at, copies,
    map(list(col), list(text)) AS text,
    map(list(col), list(moment)) AS moment,
    map(list(col), list(number)) AS number,
    map(list(col), list(flag)) AS flag
FROM parsed_cells
GROUP BY ALL

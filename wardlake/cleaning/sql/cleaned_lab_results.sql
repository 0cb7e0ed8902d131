-- Every delivered version of every laboratory result, cleaned and scored.
SELECT text['lab_result_id'] AS lab_result_id,
    text['patient_ref'] AS patient_id,
    coalesce(text['site_name'], 'Unknown') AS site,
    upper(text['test_name']) AS test_name,
    number['test_value'] AS test_value,
    text['test_unit'] AS test_unit,
    moment['collection_date'] AS collection_date,
    coalesce(text['ordering_physician'], 'Unknown') AS ordering_physician,
    row_seq,
    received_at,
    coalesce(year(collection_date)::VARCHAR, 'unknown') AS collection_year,
    copies,
    list_count([lab_result_id, patient_id, site, test_name, test_value::VARCHAR, test_unit,
        collection_date::VARCHAR, ordering_physician])::INT AS score
FROM parsed_rows
WHERE dataset = 'site_gamma_lab_results'

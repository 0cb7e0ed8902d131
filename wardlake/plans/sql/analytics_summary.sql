SELECT 'demographics' AS section, 'all' AS item, metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM demographics_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'lab_statistics', test_name, metric, value
FROM (SELECT test_name, COLUMNS(* EXCLUDE test_name)::DOUBLE FROM lab_statistics)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE test_name)))
UNION ALL SELECT 'sites', site, 'patient_count', patient_count FROM site_comparison
UNION ALL SELECT 'chapters', chapter_name, 'diagnosis_count', diagnosis_count FROM chapter_frequency
UNION ALL SELECT 'anomalies', rule, 'record_count', record_count FROM anomaly_report
UNION ALL SELECT 'source_summary', table_name, 'row_count', row_count FROM lake_full_refresh
WHERE table_name NOT IN ('medications', 'clinical_notes_metadata')
UNION ALL SELECT 'risk', 'high_risk_diabetes', 'affected_patient_count', count(patient_id)
FROM high_risk_diabetes
UNION ALL SELECT 'risk', 'high_risk_oncology', 'affected_patient_count', count(patient_id)
FROM high_risk_oncology

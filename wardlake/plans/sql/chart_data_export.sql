WITH charts (chart, row_count, total) AS (
    SELECT 'age_histogram', count(*), sum(patient_count)::DOUBLE FROM age_histogram
    UNION ALL SELECT 'chapter_frequency', count(*), sum(diagnosis_count) FROM chapter_frequency
    UNION ALL SELECT 'key_lab_five_point_summary', count(*), sum(median)
    FROM key_lab_five_point_summary
    UNION ALL SELECT 'variant_quality_points', count(*), sum(read_depth) FROM variant_quality_points
    UNION ALL SELECT 'site_comparison', count(*), sum(patient_count) FROM site_comparison
    UNION ALL SELECT 'age_lab_correlation', count(*), sum(pair_count) FROM age_lab_correlation
)
SELECT chart, row_count, coalesce(total, 0) AS control_total FROM charts

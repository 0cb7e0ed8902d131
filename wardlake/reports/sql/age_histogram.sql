-- Edges are compared in eighths of a day, in which half a year is the whole number 1461.
WITH bins AS (
    SELECT unnest(range(30))::INT AS bin_no, *
    FROM (
        SELECT 8 * min(age_days) - 1461 * (min(age_days) = max(age_days))::INT AS lo,
            8 * max(age_days) + 1461 * (min(age_days) = max(age_days))::INT AS hi,
            avg(age_years) AS age_mean, median(age_years) AS age_median
        FROM patient_ages
    )
    WHERE lo IS NOT NULL
)
SELECT bin_no,
    (lo + bin_no * (hi - lo) / 30) / 2922 AS bin_start,
    (lo + (bin_no + 1) * (hi - lo) / 30) / 2922 AS bin_end,
    count(age_days) AS patient_count, age_mean, age_median
FROM bins LEFT JOIN patient_ages ON 30 * (8 * age_days - lo) >= bin_no * (hi - lo)
    AND (30 * (8 * age_days - lo) < (bin_no + 1) * (hi - lo) OR bin_no = 29)
GROUP BY ALL

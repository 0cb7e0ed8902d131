SELECT coalesce(site, 'Unknown') AS site, count(*) AS patient_count,
    100 * count(*) / sum(count(*)) OVER () AS patient_percent
FROM patient_ages
GROUP BY 1

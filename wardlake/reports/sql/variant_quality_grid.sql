SELECT least(floor(read_depth / 10), 100)::INT AS depth_bin,
    floor(20 * allele_frequency)::INT AS frequency_bin,
    count(*) AS variant_count, count(*) FILTER (is_pathogenic) AS pathogenic_count
FROM variant_quality_points
GROUP BY ALL

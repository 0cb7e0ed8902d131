SELECT chapter_name, count(*) AS diagnosis_count,
    row_number() OVER (ORDER BY count(*) DESC, chapter_name)::INT AS frequency_rank
FROM diagnosis_chapter_mapping
GROUP BY chapter_name

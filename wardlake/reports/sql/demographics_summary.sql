SELECT count(*) AS total_patient_count,
    round(avg(age_years), 2) AS age_mean, round(median(age_years), 2) AS age_median,
    round(min(age_years), 2) AS age_min, round(max(age_years), 2) AS age_max,
    count(*) FILTER (sex = 'F') AS female_count, count(*) FILTER (sex = 'M') AS male_count,
    count(*) FILTER (sex = 'U') AS unknown_sex_count
FROM patient_ages
